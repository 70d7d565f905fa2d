"""Brute-force DuckDB reference implementations of the queries expressible in SQL, used to verify results in tests."""

BENCHMARK_OVERLAP_SQL = r"""
WITH texts AS (
    SELECT doc_id, item_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words, is_item
    FROM (SELECT doc_id, text, false AS is_item FROM documents
          UNION ALL BY NAME SELECT item_id::VARCHAR AS item_id, text, true AS is_item FROM benchmark)),
windows AS (
    SELECT item_id, span, unnest([array_to_string(words[i:i + span - 1], ' ') FOR i IN range(1, len(words) - span + 2)])
        AS phrase
    FROM (SELECT *, least(len(words), 13) AS span FROM texts WHERE is_item AND len(words) > 0)),
passages AS (
    SELECT doc_id, span, unnest(range(1, len(words) - span + 2)) AS start,
        unnest([array_to_string(words[i:i + span - 1], ' ') FOR i IN range(1, len(words) - span + 2)]) AS phrase
    FROM (SELECT *, unnest((SELECT list(DISTINCT span) FROM windows)) AS span FROM texts WHERE NOT is_item)),
hits AS (
    SELECT doc_id, count(DISTINCT word) AS n_hit, list_sort(list_distinct(list(item_id))) AS items
    FROM (SELECT doc_id, item_id, unnest(range(start, start + span)) AS word
          FROM passages JOIN windows USING (span, phrase))
    GROUP BY doc_id)
SELECT doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit, coalesce(len(items), 0) AS n_items,
    sha256(coalesce(array_to_string(items, ','), '')) AS items_sha256,
    coalesce(20 * hits.n_hit >= len(words), false) AS contaminated
FROM texts LEFT JOIN hits USING (doc_id)
WHERE NOT is_item
"""

REPEATED_PASSAGES_SQL = r"""
WITH texts AS (SELECT doc_id, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words FROM documents),
windows AS (
    SELECT doc_id, unnest(range(1, len(words) - 48)) AS start,
        unnest([array_to_string(words[i:i + 49], ' ') FOR i IN range(1, len(words) - 48)]) AS phrase
    FROM texts),
removed AS (
    SELECT DISTINCT doc_id, unnest(range(start, start + 50)) AS place
    FROM (FROM windows QUALIFY doc_id > min(doc_id) OVER (PARTITION BY phrase))),
kept AS (
    SELECT doc_id, count(*) AS n_kept, string_agg(word, ' ' ORDER BY place) AS kept_text
    FROM (SELECT doc_id, unnest(words) AS word, unnest(range(1, len(words) + 1)) AS place FROM texts)
    ANTI JOIN removed USING (doc_id, place)
    GROUP BY doc_id)
SELECT doc_id, len(words) AS n_words, len(words) - coalesce(n_kept, 0) AS n_removed,
    sha256(coalesce(kept_text, '')) AS kept_sha256
FROM texts LEFT JOIN kept USING (doc_id)
"""

WARC_ROUND_TRIP_SQL = """
WITH payloads AS (
    SELECT page_id, coalesce(html, '') AS payload, min(page_id) OVER (PARTITION BY coalesce(html, '')) AS first_id,
        unhex(sha1(coalesce(html, '')))::BIT::VARCHAR AS bits
    FROM pages)
SELECT page_id, strlen(payload) AS payload_bytes,
    array_to_string(['ABCDEFGHIJKLMNOPQRSTUVWXYZ234567'[('0b' || bits[i:i + 4])::INT + 1]
                     FOR i IN range(1, 160, 5)], '') AS payload_digest,
    if(page_id = first_id, 'response', 'revisit') AS record_type, nullif(first_id, page_id) AS refers_to
FROM payloads
"""

EMBEDDING_NEIGHBOURS_SQL = """
WITH vectors AS (
    SELECT vec_id, embedding::DOUBLE[] AS vector FROM embeddings
    WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding) AND len([x FOR x IN embedding IF x != 0]) > 0),
pairs AS (
    SELECT asking.vec_id AS query_id, other.vec_id,
        list_reduce([pair[1] * pair[2] FOR pair IN list_zip(asking.vector, other.vector)], lambda a, b: a + b) AS score
    FROM vectors asking JOIN vectors other ON len(asking.vector) = len(other.vector) AND asking.vec_id != other.vec_id
    WHERE asking.vec_id % 20 = 0)
SELECT query_id, row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id)::INT AS rank, vec_id, score
FROM pairs
QUALIFY rank <= 20
"""
