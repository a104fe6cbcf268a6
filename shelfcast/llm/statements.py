"""Plain SQL for DuckDB that states the whole result of the corpus queries which learn nothing.

It shares no method with the operators and takes no thought for speed, so it is an independent
check on them and the quickest way to read an exact definition.
"""

NEAREST_EMBEDDINGS_SQL = """
WITH vectors AS (
    SELECT DISTINCT vec_id, [floor(256 * x::DOUBLE)::BIGINT FOR x IN embedding] AS vector
    FROM embeddings
    WHERE vec_id IS NOT NULL AND len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)
), scored AS (
    SELECT q.vec_id AS query_id, v.vec_id,
        coalesce(list_sum([p[1] * p[2] FOR p IN list_zip(q.vector, v.vector)]), 0)::BIGINT AS score
    FROM vectors q JOIN vectors v ON q.vec_id <> v.vec_id
    WHERE q.vec_id % 50 = 0
)
SELECT query_id, (row_number() OVER best)::INTEGER AS rank, vec_id, score
FROM scored
WINDOW best AS (PARTITION BY query_id ORDER BY score DESC, vec_id)
QUALIFY rank <= 5
"""

REPEATED_PASSAGES_SQL = r"""
WITH texts AS MATERIALIZED (
    SELECT row_number() OVER () AS text_no, doc_id,
        regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words
    FROM documents
), placed AS (
    SELECT text_no, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts
), windows AS (
    SELECT text_no, place, string_agg(word, ' ') OVER ahead AS passage
    FROM placed
    WINDOW ahead AS (PARTITION BY text_no ORDER BY place ROWS BETWEEN CURRENT ROW AND 34 FOLLOWING)
    QUALIFY count(*) OVER ahead = 35
), covered AS (
    SELECT text_no, unnest(range(place, place + 35)) AS place
    FROM windows
    WHERE passage IN (SELECT passage FROM windows GROUP BY passage HAVING count(*) > 1)
), kept AS (
    SELECT text_no, count(*) AS n_kept, string_agg(word, ' ' ORDER BY place) AS text
    FROM placed ANTI JOIN covered USING (text_no, place)
    GROUP BY text_no
)
SELECT doc_id, len(words) AS n_words, len(words) - coalesce(n_kept, 0) AS n_removed,
    sha256(coalesce(text, '')) AS kept_sha256
FROM texts LEFT JOIN kept USING (text_no)
"""

NEAR_DUPLICATE_CLASSES = r"""
WITH RECURSIVE texts AS MATERIALIZED (
    SELECT row_number() OVER () AS text_no, doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x20\x09-\x0D]+') AS words
    FROM documents
), placed AS (
    SELECT text_no, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts
), occurrences AS (
    SELECT text_no, string_agg(word, ' ') OVER ahead AS gram
    FROM texts LEFT JOIN placed USING (text_no)
    WINDOW ahead AS (PARTITION BY text_no ORDER BY place ROWS BETWEEN CURRENT ROW AND 4 FOLLOWING)
    QUALIFY count(*) OVER ahead = 5 OR coalesce(place, 1) = 1
), grams AS (
    SELECT *, count(*) OVER (PARTITION BY text_no) AS size
    FROM (SELECT DISTINCT text_no, coalesce(gram, '') AS gram FROM occurrences)
), links AS MATERIALIZED (
    SELECT a.text_no, b.text_no AS other
    FROM grams a JOIN grams b ON a.gram = b.gram AND a.text_no <> b.text_no
    GROUP BY a.text_no, b.text_no, a.size, b.size
    HAVING 5 * count(*) >= 4 * (a.size + b.size - count(*))
), reached(text_no, member) AS (
    SELECT text_no, doc_id FROM texts
    UNION
    SELECT other, member FROM reached JOIN links USING (text_no)
)
SELECT doc_id,
    (SELECT min(member) FROM reached WHERE reached.text_no = texts.text_no) AS class_id,
    (SELECT count(*) FROM links WHERE links.text_no = texts.text_no) AS n_links
FROM texts
"""

BENCHMARK_CONTAMINATION = r"""
WITH texts AS MATERIALIZED (
    SELECT row_number() OVER () AS text_no, doc_id, item_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM (
        SELECT doc_id, text FROM documents
        UNION ALL BY NAME
        SELECT coalesce(item_id::VARCHAR, '') AS item_id, text FROM benchmark
    )
), placed AS (
    SELECT text_no, item_id, least(len(words), 10) AS size,
        unnest(words) AS word, generate_subscripts(words, 1) AS place
    FROM texts
), suffixes AS (
    SELECT *, list(word) OVER ahead AS passage
    FROM placed
    WINDOW ahead AS (PARTITION BY text_no ORDER BY place ROWS BETWEEN CURRENT ROW AND 9 FOLLOWING)
), hits AS (
    SELECT d.text_no, i.text_no AS item_no, i.item_id, d.place, d.place - i.place AS shift, i.size
    FROM suffixes d JOIN suffixes i ON d.word = i.word AND d.passage[1:i.size] = i.passage
    WHERE d.item_id IS NULL AND i.item_id IS NOT NULL AND len(i.passage) = i.size
), runs AS (
    SELECT *, place - row_number() OVER (PARTITION BY text_no, item_no, shift ORDER BY place) AS run
    FROM hits
), matches AS (
    SELECT text_no, item_id, range(min(place), max(place + size)) AS places
    FROM runs
    GROUP BY text_no, item_no, item_id, shift, run
), found AS (
    SELECT text_no, len(list_distinct(flatten(list(places)))) AS n_hit,
        list_sort(list(DISTINCT item_id)) AS items, max(len(places)) AS longest
    FROM matches
    GROUP BY text_no
)
SELECT doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit,
    coalesce(len(items), 0) AS n_items,
    sha256(coalesce(array_to_string(items, ','), '')) AS items_sha256,
    items IS NOT NULL AS contaminated, coalesce(longest, 0) AS longest_match
FROM texts LEFT JOIN found USING (text_no)
WHERE item_id IS NULL
"""
