"""DuckDB reference SQL for the text queries."""

WORDS_CTES = """
corpus AS (SELECT * FROM review_texts WHERE text IS NOT NULL),
words AS (
    SELECT doc_id, stars, unnest(string_split(rtrim(text, ' '), ' ')) AS word
    FROM corpus WHERE text = '' OR rtrim(text, ' ') <> ''
)"""

TFIDF_CTES = f"""{WORDS_CTES},
frequencies AS (
    SELECT doc_id, word, count(*) AS occurrences, count(*) / sum(count(*)) OVER (PARTITION BY doc_id) AS tf
    FROM words GROUP BY doc_id, word
),
scores AS (
    SELECT word, sum(occurrences)::BIGINT AS occurrences, count(*) AS doc_freq,
           ln(documents / doc_freq) AS idf, ln(documents // doc_freq) AS floor_idf,
           avg(tf) * idf AS mean_score, arg_max(tf, doc_id) * floor_idf AS last_score
    FROM (SELECT *, (SELECT count(*) FROM corpus) AS documents FROM frequencies) GROUP BY word, documents
)"""


def _multiply_uint32(value: str, factor: int) -> str:
    return f"(({value})::UBIGINT * {factor}::UBIGINT % 4294967296::UBIGINT)"


def _rotate_left_uint32(value: str, bits: int) -> str:
    return f"({_multiply_uint32(value, 1 << bits)} | (({value}) >> {32 - bits}))"


def _murmur3_mix_block(block: str) -> str:
    return _multiply_uint32(
        _rotate_left_uint32(_multiply_uint32(block, 0xCC9E2D51), 15), 0x1B873593
    )


# MurmurHash3_x86_32 with seed 42 over each word's UTF-8 bytes, read as 4-byte little-endian blocks.
_HASH_BUCKET_CTES = f"""
spelled AS (
    SELECT word, strlen(word) AS size, hex(encode(word)) || '00000000' AS digits,
           [('0x' || digits[i + 6:i + 7] || digits[i + 4:i + 5] || digits[i + 2:i + 3] || digits[i:i + 1])::UBIGINT
            FOR i IN range(1, 2 * size + 2, 8)] AS blocks
    FROM (SELECT DISTINCT word FROM words)
),
scrambled AS (SELECT word, size, [{_murmur3_mix_block("block")} FOR block IN blocks] AS blocks FROM spelled),
mixed AS (
    SELECT word, xor(xor(list_reduce(
        list_prepend(42::UBIGINT, blocks[:-2]),
        lambda state, block: ({_rotate_left_uint32("xor(state, block)", 13)} * 5 + 3864292196::UBIGINT) % 4294967296::UBIGINT
    ), blocks[-1]), size::UBIGINT) AS state
    FROM scrambled
),
finished AS (
    SELECT word, {_multiply_uint32("xor(state, state >> 16)", 0x85EBCA6B)} AS once,
           {_multiply_uint32("xor(once, once >> 13)", 0xC2B2AE35)} AS twice, xor(twice, twice >> 16)::BIGINT AS unsigned
    FROM mixed
),
buckets AS (
    SELECT word, (((unsigned - (unsigned >> 31 << 32)) % 15000 + 15000) % 15000)::INT AS bucket FROM finished
)"""

HASHED_VECTOR_CTES = f"""{WORDS_CTES}, {_HASH_BUCKET_CTES},
bucket_counts AS (SELECT doc_id, bucket, count(*) AS occurrences FROM words JOIN buckets USING (word) GROUP BY ALL),
vectors AS MATERIALIZED (
    SELECT doc_id, bucket,
           occurrences * ln(((SELECT count(*) FROM corpus) + 1) / (count(*) OVER (PARTITION BY bucket) + 1)) AS tfidf
    FROM bucket_counts
)"""

CORPUS_STATS = f"""
WITH {WORDS_CTES}
SELECT (SELECT count(*) FROM corpus) AS documents, count(*) AS occurrences, count(DISTINCT word) AS distinct_words
FROM words
"""

RANKED_WORD_COUNTS = f"""
WITH {WORDS_CTES}
SELECT word, count(*) AS occurrences, row_number() OVER (ORDER BY count(*) DESC, word) AS rank_no
FROM words GROUP BY word
"""

TERM_FREQUENCIES = f"WITH {TFIDF_CTES} SELECT * FROM frequencies"

WORD_IDF = f"WITH {TFIDF_CTES} SELECT word, doc_freq, idf, floor_idf FROM scores"

WORD_TFIDF = f"WITH {TFIDF_CTES} SELECT word, mean_score, last_score FROM scores"

DOCUMENT_KEYWORDS = f"""
WITH {TFIDF_CTES}
SELECT doc_id, (row_number() OVER (PARTITION BY doc_id ORDER BY round(tf * idf, 9) DESC, word))::INT AS rank_no,
       word, tf * idf AS score
FROM frequencies JOIN scores USING (word) WHERE word <> '' QUALIFY rank_no <= 10
"""

HASHED_COUNTS = f"WITH {HASHED_VECTOR_CTES} SELECT * FROM bucket_counts"

HASHED_TFIDF = f"WITH {HASHED_VECTOR_CTES} SELECT * FROM vectors"
