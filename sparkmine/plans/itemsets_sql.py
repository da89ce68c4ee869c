"""DuckDB reference SQL for the itemset queries."""

from sparkmine.plans.ratings_sql import VALID_RATING_FILTER
from sparkmine.plans.text_sql import WORDS_CTES


def _baskets_cte(name: str, source_table: str) -> str:
    """Build the CTEs ``<name>`` (deduplicated rows) and ``<name>_size`` (basket count, min support, chunk count)."""
    return f"""
{name} AS MATERIALIZED (SELECT DISTINCT basket_id, item FROM {source_table} WHERE basket_id <> '' AND item <> ''),
{name}_size AS (
    SELECT count(DISTINCT basket_id) AS baskets, greatest(30, (baskets + 999) // 1000) AS threshold,
           greatest(4, (baskets + 49999) // 50000) AS chunks
    FROM {name}
)"""


def _frequent_itemsets_cte(
    name: str, baskets_table: str, min_support: str, chunk_expr: str = "0"
) -> str:
    """Build CTEs that recursively mine each chunk's frequent itemsets, tracking the baskets that contain them."""
    return f"""
{name}_items AS MATERIALIZED (
    SELECT {chunk_expr} AS part, basket_id, item FROM {baskets_table} QUALIFY count(*) OVER (PARTITION BY part, item) >= {min_support}
),
{name}_holders AS (
    SELECT part, basket_id, [item] AS items FROM {name}_items
    UNION ALL
    SELECT part, basket_id, list_append(items, item) AS longer
    FROM {name}_holders JOIN {name}_items USING (part, basket_id) WHERE item > items[-1]
    QUALIFY count(*) OVER (PARTITION BY part, longer) >= {min_support}
),
{name} AS MATERIALIZED (
    SELECT items, array_to_string(items, ',') AS itemset, len(items)::INT AS set_size, count(*) AS support
    FROM {name}_holders GROUP BY part, items
)"""


def _supports_sql(candidates_table: str, baskets_table: str) -> str:
    """Build a subquery returning ``items`` and ``support`` for each candidate with nonzero support."""
    return f"""(
    SELECT items, count(*) AS support FROM (
        SELECT items FROM (SELECT DISTINCT items, unnest(items) AS item FROM {candidates_table}) JOIN {baskets_table} USING (item)
        GROUP BY items, basket_id HAVING count(*) = len(items)
    ) GROUP BY items
)"""


_BASKETS_CTE = _baskets_cte("held", "basket_items")
_THRESHOLD = "(SELECT threshold FROM held_size)"
_FREQUENT_CTE = f"RECURSIVE {_BASKETS_CTE}, {_frequent_itemsets_cte('frequent', 'held', _THRESHOLD)}"

# Bitwise CRC-32 of the basket ID's UTF-8 bytes, least significant bit of each byte first.
_CRC32 = """xor(4294967295, list_reduce(
        list_prepend(4294967295, [(('0x' || substr(hex(encode(basket_id)), i // 8 * 2 + 1, 2))::BIGINT >> i % 8) & 1
                                  FOR i IN range(8 * strlen(basket_id))]),
        lambda crc, digit: xor(crc >> 1, xor(crc & 1, digit) * 3988292384)))"""

_MERGED_BASKET_ITEMS = """(
    SELECT basket_id, item FROM basket_items
    UNION ALL SELECT split_part(line, ',', 1), split_part(line, ',', 2) FROM basket_lines
)"""

BASKET_SETS = """
SELECT basket_id, array_to_string(list_sort(list(DISTINCT item)), ',') AS itemset,
       count(DISTINCT item)::INT AS set_size, count(*) AS item_rows
FROM basket_items WHERE basket_id <> '' AND item <> '' GROUP BY basket_id
"""

FREQUENT_ITEMS = f"""
WITH {_BASKETS_CTE}
SELECT item, count(*) AS support, count(*) / (SELECT baskets FROM held_size) AS basket_share
FROM held GROUP BY item HAVING count(*) >= {_THRESHOLD}
"""

FREQUENT_ITEMSETS = f"""
WITH {_FREQUENT_CTE} SELECT itemset, set_size, support, row_number() OVER (ORDER BY set_size, items) AS row_no FROM frequent
"""

REPORT_LINES = f"""
WITH {_FREQUENT_CTE}
SELECT set_size, count(*) AS set_count,
       string_agg('(' || array_to_string(items, ', ') || ')', ', ' ORDER BY items) AS line
FROM frequent GROUP BY set_size
"""

MAXIMAL_ITEMSETS = f"""
WITH {_FREQUENT_CTE}
SELECT itemset, set_size, support FROM frequent own
WHERE NOT EXISTS (FROM frequent other WHERE other.set_size > own.set_size AND list_has_all(other.items, own.items))
"""

ASSOCIATION_RULES = f"""
WITH {_FREQUENT_CTE}, splits AS (SELECT *, unnest(items) AS consequent FROM frequent)
SELECT rest.itemset AS antecedent, consequent, splits.support, splits.support / rest.support AS confidence,
       confidence / (single.support / (SELECT baskets FROM held_size)) AS lift
FROM splits
JOIN frequent rest ON rest.items = [item FOR item IN splits.items IF item <> consequent]
JOIN frequent single ON single.items = [consequent]
WHERE confidence >= 0.5
"""

ITEM_SUGGESTIONS = f"""
WITH {_FREQUENT_CTE}, splits AS (SELECT *, unnest(items) AS item FROM frequent),
rules AS (
    SELECT rest.items, item, splits.support / rest.support AS certainty
    FROM splits JOIN frequent rest ON rest.items = [other FOR other IN splits.items IF other <> item]
    WHERE certainty >= 0.5
)
SELECT basket_id, item, max(certainty) AS confidence,
       (row_number() OVER (PARTITION BY basket_id ORDER BY max(certainty) DESC, item))::INT AS rank_no
FROM rules JOIN frequent_holders USING (items) ANTI JOIN held USING (basket_id, item)
GROUP BY basket_id, item
"""

CHUNK_CANDIDATES = f"""
WITH RECURSIVE {_BASKETS_CTE},
chunks AS (
    SELECT basket_id, {_CRC32} % (SELECT chunks FROM held_size) AS chunk FROM (SELECT DISTINCT basket_id FROM held)
),
chunked AS (SELECT * FROM held JOIN chunks USING (basket_id)),
{_frequent_itemsets_cte("in_chunk", "chunked", "(SELECT greatest(1, threshold // chunks) FROM held_size)", "chunk")}
SELECT itemset, chunks_hit, support, support >= {_THRESHOLD} AS is_frequent
FROM (SELECT items, itemset, count(*)::INT AS chunks_hit FROM in_chunk GROUP BY ALL)
JOIN {_supports_sql("in_chunk", "held")} USING (items)
"""

WATCHED_SUPPORT = f"""
WITH {_BASKETS_CTE},
watched AS (
    SELECT set_id, list_sort(list_distinct([member FOR member IN members IF member <> ''])) AS items FROM watched_sets
)
SELECT set_id, len(items)::INT AS set_size, coalesce(support, 0) AS support
FROM watched LEFT JOIN {_supports_sql("watched", "held")} USING (items) WHERE len(items) > 0
"""

CO_RATED_SETS = f"""
WITH RECURSIVE rated AS (SELECT DISTINCT user_id AS basket_id, business_id AS item FROM train_ratings WHERE {VALID_RATING_FILTER}),
{_frequent_itemsets_cte("frequent", "rated", "15")}
SELECT itemset AS businesses, set_size, support FROM frequent WHERE set_size >= 2
"""

WORD_SETS = f"""
WITH RECURSIVE {WORDS_CTES}, used AS (SELECT DISTINCT doc_id AS basket_id, word AS item FROM words WHERE word <> ''),
{_frequent_itemsets_cte("frequent", "used", "(SELECT greatest(30, (count(*) + 9) // 10) FROM corpus)")}
SELECT array_to_string(items, ' ') AS word_set, set_size, support FROM frequent
"""

ITEMSET_TRENDS = f"""
WITH {_FREQUENT_CTE}, {_baskets_cte("merged", _MERGED_BASKET_ITEMS)},
{_frequent_itemsets_cte("now_frequent", "merged", "(SELECT threshold FROM merged_size)")},
either AS (
    SELECT items, itemset,
           CASE WHEN frequent.support IS NULL THEN 'entered' WHEN now_frequent.support IS NULL THEN 'left'
                ELSE 'stayed' END AS trend
    FROM frequent FULL JOIN now_frequent USING (items, itemset)
)
SELECT itemset, coalesce(earlier.support, 0) AS old_support, later.support AS new_support, trend
FROM either
LEFT JOIN {_supports_sql("either", "held")} earlier USING (items)
JOIN {_supports_sql("either", "merged")} later USING (items)
"""
