-- Scored posts, computed relationally: one row per source row with its
-- cleaned text, tokens, topic (as written and corrected), region (gated and
-- ungated), compound score and polarity.  Tokens are unnested with their
-- positions and joined to the dictionaries; window functions over positions
-- apply the booster, negator and contrast rules.
-- The source placeholder below is replaced by a query with columns post_id,
-- ts, text, lang, user_location and tag (a region tag carried through).
WITH source AS (
    __POSTS__
),
base AS (
    SELECT row_number() OVER () AS rid, post_id, ts, text, lang, user_location, tag,
           regexp_replace(regexp_replace(text, '[^A-Za-z#\[\x{09}-\x{0D}\x{1C}-\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]', '', 'g'),
                          '[\x{09}-\x{0D}\x{1C}-\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+', ' ', 'g') AS clean,
           lower(regexp_replace(regexp_replace(user_location, '[^A-Za-z\[\x{09}-\x{0D}\x{1C}-\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]', '', 'g'),
                          '[\x{09}-\x{0D}\x{1C}-\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+', ' ', 'g')) AS location_norm
    FROM source
),
token_lists AS (
    SELECT rid, list_filter(string_split(lower(clean), ' '), lambda x: x <> '') AS toks
    FROM base WHERE clean IS NOT NULL
),
tokens AS (
    SELECT rid, t.tok, t.pos
    FROM token_lists, LATERAL (SELECT unnest(toks) AS tok, generate_subscripts(toks, 1) AS pos) t
),
word_terms AS (
    SELECT tt.term, min(tl.priority) AS priority
    FROM topic_terms tt JOIN topic_list tl ON tt.topic = tl.topic
    WHERE position(' ' IN tt.term) = 0
    GROUP BY tt.term
),
phrase_terms AS (
    SELECT array_to_string(list_filter(string_split(tt.term, ' '), lambda x: x <> ''), ' ') AS phrase,
           min(tl.priority) AS priority
    FROM topic_terms tt JOIN topic_list tl ON tt.topic = tl.topic
    WHERE position(' ' IN tt.term) > 0
    GROUP BY 1
),
word_match AS (
    SELECT tokens.rid, min(w.priority) AS priority
    FROM tokens JOIN word_terms w ON tokens.tok = w.term GROUP BY tokens.rid
),
phrase_match AS (
    SELECT tl.rid, min(p.priority) AS priority
    FROM token_lists tl JOIN phrase_terms p
      ON p.phrase <> '' AND position(' ' || p.phrase || ' ' IN ' ' || array_to_string(tl.toks, ' ') || ' ') > 0
    GROUP BY tl.rid
),
post_topic AS (
    SELECT m.rid, tl.topic FROM word_match m JOIN topic_list tl ON tl.priority = m.priority
),
post_topic_corrected AS (
    SELECT m.rid, tl.topic
    FROM (SELECT rid, min(priority) AS priority
          FROM (SELECT * FROM word_match UNION ALL SELECT * FROM phrase_match) GROUP BY rid) m
    JOIN topic_list tl ON tl.priority = m.priority
),
loc_tokens AS (
    SELECT rid, location_norm, unnest(list_filter(string_split(location_norm, ' '), lambda x: x <> '')) AS tok
    FROM base
    WHERE location_norm IS NOT NULL AND location_norm <> ''
),
region_match AS (
    SELECT l.rid, min(rn.priority) AS priority,
           bool_or(EXISTS (SELECT 1 FROM gate_fragments g WHERE position(g.fragment IN l.location_norm) > 0)) AS gated
    FROM loc_tokens l JOIN region_aliases a ON l.tok = a.alias JOIN region_names rn ON rn.region = a.region
    GROUP BY l.rid
),
post_region AS (
    SELECT m.rid, rn.region FROM region_match m JOIN region_names rn ON rn.priority = m.priority WHERE m.gated
),
post_region_ungated AS (
    SELECT m.rid, rn.region FROM region_match m JOIN region_names rn ON rn.priority = m.priority
),
lex AS (
    SELECT term, valence,
           CASE kind WHEN 'word' THEN 0 WHEN 'booster' THEN 1 WHEN 'dampener' THEN 2 WHEN 'negator' THEN 3 END AS k
    FROM lexicon
),
marked AS (
    SELECT t.rid, t.pos, lex.k, lex.valence,
           lag(lex.k, 1) OVER w AS k1, lag(lex.k, 2) OVER w AS k2, lag(lex.k, 3) OVER w AS k3,
           min(CASE WHEN t.tok = 'but' THEN t.pos END) OVER (PARTITION BY t.rid) AS but_pos
    FROM tokens t LEFT JOIN lex ON t.tok = lex.term
    WINDOW w AS (PARTITION BY t.rid ORDER BY t.pos)
),
valued AS (
    SELECT rid,
           CASE WHEN k = 0 AND valence IS NOT NULL THEN
               (valence + sign(valence) * (
                    (CASE k1 WHEN 1 THEN 0.293 WHEN 2 THEN -0.293 ELSE 0.0 END)
                  + (CASE k2 WHEN 1 THEN 0.293 * 0.95 WHEN 2 THEN -0.293 * 0.95 ELSE 0.0 END)
                  + (CASE k3 WHEN 1 THEN 0.293 * 0.9 WHEN 2 THEN -0.293 * 0.9 ELSE 0.0 END)))
               * (CASE WHEN k1 = 3 THEN -0.74 ELSE 1.0 END)
               * (CASE WHEN k2 = 3 THEN -0.74 ELSE 1.0 END)
               * (CASE WHEN k3 = 3 THEN -0.74 ELSE 1.0 END)
               * (CASE WHEN but_pos IS NULL THEN 1.0 WHEN pos < but_pos THEN 0.5 WHEN pos > but_pos THEN 1.5 ELSE 1.0 END)
           ELSE 0.0 END AS v
    FROM marked
),
sums AS (SELECT rid, sum(v) AS s FROM valued GROUP BY rid),
scored AS (
    SELECT b.rid, b.post_id, b.ts, b.lang, b.text, b.clean, b.tag,
           CASE WHEN b.text IS NULL THEN NULL
                ELSE round(coalesce(s.s, 0.0) / sqrt(coalesce(s.s, 0.0) * coalesce(s.s, 0.0) + 15), 4) END AS compound
    FROM base b LEFT JOIN sums s ON b.rid = s.rid
),
polarized AS (
    SELECT *, CASE WHEN compound > 0.2 THEN 1 WHEN compound < -0.1 THEN -1 ELSE 0 END AS polarity FROM scored
),
enriched AS (
    SELECT p.rid, p.post_id, p.ts, pt.topic, pr.region, p.tag, p.compound, p.polarity
    FROM polarized p JOIN post_topic pt ON p.rid = pt.rid LEFT JOIN post_region pr ON p.rid = pr.rid
    WHERE p.lang = 'en' AND p.text IS NOT NULL
),
enriched_corrected AS (
    SELECT p.rid, p.post_id, p.ts, pt.topic, pr.region, p.compound, p.polarity
    FROM polarized p JOIN post_topic_corrected pt ON p.rid = pt.rid LEFT JOIN post_region_ungated pr ON p.rid = pr.rid
    WHERE p.lang = 'en' AND p.text IS NOT NULL
)
