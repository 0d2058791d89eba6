"""Table readers, the raw feed decoder, relay line codecs and payload decoders."""
