"""Column-level building blocks: text cleaning, number spelling, literal lookups."""
