"""DuckDB reference queries for the corpus job columns expressible in SQL. Tests compare job output against them."""

_WORD_PATTERN = r"[^\x20\x09-\x0D]+"
_LOWERCASE_TEXT = "translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"

SOURCE_SIZES = f"""
SELECT doc_id, len(regexp_extract_all(coalesce(text, ''), '{_WORD_PATTERN}')) AS size,
       (sum(size) OVER (PARTITION BY source))::BIGINT AS source_size
FROM documents"""

NEAR_DUPLICATE_GROUPS = f"""
WITH RECURSIVE split AS (SELECT doc_id, regexp_extract_all({_LOWERCASE_TEXT}, '{_WORD_PATTERN}') AS words FROM documents),
placed AS (SELECT doc_id, len(words) AS n, unnest(words) AS word, unnest(range(len(words))) AS place FROM split),
shingles AS (
    SELECT DISTINCT doc_id, string_agg(word, ' ') OVER five AS shingle FROM placed
    WINDOW five AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 4 FOLLOWING)
    QUALIFY place <= greatest(n - 5, 0)),
sized AS (SELECT *, count(*) OVER (PARTITION BY doc_id) AS size FROM shingles),
links AS (
    SELECT own.doc_id, other.doc_id AS other_id FROM sized own JOIN sized other USING (shingle)
    GROUP BY own.doc_id, other.doc_id, own.size, other.size
    HAVING 100 * count(*) >= 75 * (own.size + other.size - count(*))),
reached AS (
    SELECT doc_id, doc_id AS origin FROM documents
    UNION SELECT other_id, origin FROM reached JOIN links USING (doc_id))
SELECT doc_id, coalesce(max(size), 0) AS n_shingles, min(origin) AS component_id
FROM reached LEFT JOIN (SELECT DISTINCT doc_id, size FROM sized) USING (doc_id) GROUP BY doc_id"""

MAXIMAL_CHATS = """
WITH chats AS (
    SELECT conv_id, count(*)::INT AS n_turns,
           string_agg(concat('<|im_start|>', coalesce(role, 'unknown'), chr(10), text, '<|im_end|>', chr(10)), ''
                      ORDER BY turn) AS text
    FROM (SELECT DISTINCT * FROM conversations) GROUP BY conv_id)
SELECT * FROM chats own WHERE NOT EXISTS (
    SELECT 1 FROM chats other
    WHERE starts_with(other.text, own.text) AND (other.n_turns > own.n_turns OR other.conv_id < own.conv_id))"""

NEAREST_VECTORS = """
WITH usable AS (
    SELECT vec_id, list_transform(embedding, lambda x: floor(1024 * x::DOUBLE)) AS vector FROM embeddings
    WHERE len(list_filter(embedding, lambda x: isfinite(x))) = len(embedding)),
scored AS (
    SELECT query.vec_id AS query_id, other.vec_id, list_inner_product(query.vector, other.vector)::BIGINT AS score
    FROM usable query JOIN usable other ON query.vec_id <> other.vec_id WHERE query.vec_id % 100 = 0)
SELECT query_id, (row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id))::INT AS rank, vec_id, score
FROM scored QUALIFY rank <= 10"""

# DuckDB has no CRC-32 function, so the `folds` CTE computes it bit by bit.
ADD_ONE_SCORES = f"""
WITH tokens AS (
    SELECT doc_id, unnest(list_append(regexp_extract_all({_LOWERCASE_TEXT}, '{_WORD_PATTERN}'), '')) AS token FROM documents),
folds AS (
    SELECT doc_id, xor(4294967295, list_reduce(
        flatten([[ascii(digit)::BIGINT, 0, 0, 0, 0, 0, 0, 0] FOR digit IN string_split(doc_id::VARCHAR, '')]),
        lambda crc, byte: xor(xor(crc, byte) >> 1, (xor(crc, byte) & 1) * 3988292384), 4294967295)) % 7 = 2 AS held_out
    FROM documents),
counts AS (SELECT token, count(*) AS seen FROM tokens JOIN folds USING (doc_id) WHERE NOT held_out GROUP BY token)
SELECT doc_id, held_out, count(*) AS n_tokens, count(seen) AS n_known,
       (SELECT sum(seen) FROM counts)::BIGINT AS train_tokens,
       sum(log10((coalesce(seen, 0) + 1) / (SELECT sum(seen) + count(*) + 1 FROM counts))) AS base_score
FROM tokens JOIN folds USING (doc_id) LEFT JOIN counts USING (token) GROUP BY doc_id, held_out"""

BASE_QUALITY = f"""
WITH split AS (
    SELECT doc_id, coalesce(text, '') AS body, regexp_extract_all(body, '{_WORD_PATTERN}') AS words,
           list_filter(string_split(body, chr(10)), lambda line: regexp_matches(line, '{_WORD_PATTERN}')) AS lines
    FROM documents),
windows AS (SELECT doc_id, start, words[start:start + 7] AS run FROM split, range(1, len(words) - 6) AS starts(start)),
repeats AS (SELECT doc_id, start FROM windows QUALIFY count(*) OVER (PARTITION BY doc_id, run) > 1),
covered AS (SELECT doc_id, count(DISTINCT start + step) AS n FROM repeats, range(8) AS steps(step) GROUP BY doc_id)
SELECT doc_id, len(words) AS n_words, coalesce(length(array_to_string(words, '')), 0) AS word_chars,
       len(regexp_extract_all(body, '[#*$%&|<>]')) AS n_symbols, len(lines) - len(list_distinct(lines)) AS n_dup_lines,
       coalesce(n, 0) AS n_repeat_words, n_words < 20 OR 100 * n_repeat_words > 30 * n_words AS base_failed
FROM split LEFT JOIN covered USING (doc_id)"""

BASE_LICENSE_PHRASES = rf"""
WITH split AS (
    SELECT doc_id, regexp_extract_all({_LOWERCASE_TEXT}, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words FROM documents),
places AS (
    SELECT doc_id, start, CASE
        WHEN words[start + 1:start + 4] = ['under', 'the', 'mit', 'license'] THEN 'mit'
        WHEN words[start + 1:start + 4] = ['apache', 'license', 'version', '2'] THEN 'apache-2'
        WHEN words[start + 1:start + 3] = ['cc', 'by', 'nc'] THEN 'cc-by-nc' END AS label
    FROM split, range(len(words)) AS starts(start) WHERE label IS NOT NULL)
SELECT doc_id, max(len(words)) AS n_words, count(label) AS n_base, min(start) AS first_word, max(start) AS last_word,
       coalesce(string_agg(DISTINCT label, ',' ORDER BY label), '') AS base_labels
FROM split LEFT JOIN places USING (doc_id) GROUP BY doc_id"""
