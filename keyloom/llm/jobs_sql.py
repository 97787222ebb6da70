"""Naive DuckDB reference queries for the corpus job logic expressible in SQL, sharing no code with the operators."""

_WORDS = r"""
SELECT doc_id, regexp_extract_all(
           translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
           '[^\x20\x09-\x0D]+') AS words
FROM documents"""

NEAR_DUPLICATE_GROUPS = f"""
WITH RECURSIVE
sets AS (
    SELECT doc_id, list_distinct([
               array_to_string(words[i : i + 2], ' ') FOR i IN range(1, greatest(len(words) - 2, 1) + 1)
               IF len(words) > 0]) AS shingles
    FROM ({_WORDS})),
members AS (SELECT doc_id, len(shingles) AS size, unnest(shingles) AS shingle FROM sets),
links AS (
    SELECT a.doc_id AS origin, b.doc_id AS target FROM members a JOIN members b USING (shingle)
    GROUP BY a.doc_id, b.doc_id, a.size, b.size HAVING 100 * count(*) >= 85 * (a.size + b.size - count(*))),
reachable AS (
    SELECT doc_id, doc_id AS other FROM sets
    UNION SELECT doc_id, target FROM reachable JOIN links ON other = origin)
SELECT doc_id, len(shingles) AS n_shingles, component_id, doc_id = component_id AS kept
FROM sets JOIN (SELECT doc_id, min(other) AS component_id FROM reachable GROUP BY doc_id) USING (doc_id)"""

# CRC-32 of the ID's decimal string, computed bit by bit with the reflected polynomial 0xEDB88320.
_ID_CRC32 = """xor(4294967295, list_reduce(
    [4294967295] || flatten([[ascii(c)::BIGINT, 0, 0, 0, 0, 0, 0, 0] FOR c IN string_split(doc_id::VARCHAR, '')]),
    lambda crc, byte: xor(xor(crc, byte) >> 1, (xor(crc, byte) & 1) * 3988292384)))"""

WORD_MODEL_SCORES = f"""
WITH tokens AS (SELECT doc_id, {_ID_CRC32} % 10 = 0 AS held_out, unnest(words || [' ']) AS token FROM ({_WORDS})),
counts AS (SELECT token, count(*) AS c FROM tokens WHERE NOT held_out GROUP BY token),
totals AS (SELECT coalesce(sum(c), 0)::BIGINT AS n, count(*) AS v FROM counts)
SELECT doc_id, held_out, count(*) AS n_tokens, count(c) AS n_known, n AS train_tokens,
       sum(log10((coalesce(c, 0) + 0.1::DOUBLE) / (n + 0.1::DOUBLE * (v + 1)))) AS base_score
FROM tokens LEFT JOIN counts USING (token), totals GROUP BY doc_id, held_out, n"""
