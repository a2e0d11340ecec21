"""DuckDB SQL reference implementations of selected queries. Not designed to scale."""

_LOWERCASE_TEXT_SQL = "translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"

EXACT_DUPLICATE_GROUPS = f"""
    SELECT doc_id, max(doc_id) OVER copies AS keep_id, count(*) OVER copies AS group_size,
        doc_id = keep_id AS kept, sha256(lowered) AS text_sha256
    FROM (SELECT doc_id, {_LOWERCASE_TEXT_SQL} AS lowered FROM documents)
    WINDOW copies AS (PARTITION BY lowered)"""

NEAR_DUPLICATE_CLASSES = rf"""
    WITH RECURSIVE words AS (
        SELECT doc_id, regexp_extract_all({_LOWERCASE_TEXT_SQL}, '[^\x20\x09-\x0D]+') AS words FROM documents
    ), sets AS (
        SELECT doc_id, list_distinct([
            array_to_string(words[place : place + 3], ' ')
            FOR place IN generate_series(1, greatest(len(words) - 3, least(len(words), 1)))
        ]) AS shingles
        FROM words
    ), entries AS (
        SELECT doc_id, len(shingles) AS size, unnest(shingles) AS shingle FROM sets
    ), links AS (
        SELECT a.doc_id, b.doc_id AS other
        FROM entries a JOIN entries b ON a.shingle = b.shingle AND a.doc_id <> b.doc_id
        GROUP BY a.doc_id, b.doc_id, a.size, b.size
        HAVING 100 * count(*) >= 85 * (a.size + b.size - count(*))
    ), reached AS (
        SELECT doc_id, doc_id AS other FROM documents
        UNION
        SELECT reached.doc_id, links.other FROM reached JOIN links ON reached.other = links.doc_id
    )
    SELECT doc_id, len(shingles) AS n_shingles,
        (SELECT min(other) FROM reached WHERE reached.doc_id = sets.doc_id) AS component_id,
        (SELECT count(*) FROM links WHERE links.doc_id = sets.doc_id) AS n_links
    FROM sets"""

_WORDS_SQL = (
    rf"regexp_extract_all({_LOWERCASE_TEXT_SQL}, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+')"
)

BENCHMARK_CONTAMINATION = f"""
    WITH texts AS (
        SELECT doc_id, {_WORDS_SQL} AS words FROM documents
    ), items AS (
        SELECT item_id, {_WORDS_SQL} AS words, least(len(words), 13) AS size FROM benchmark
    ), windows AS (
        SELECT item_id, unnest([
            words[place : place + size - 1] FOR place IN generate_series(1, len(words) - size + 1)
        ]) AS passage
        FROM items WHERE size > 0
    ), passages AS (
        SELECT doc_id, unnest([
            {{'place': place, 'passage': words[place : place + size - 1]}}
            FOR place IN generate_series(1, len(words) - size + 1)
        ]) AS found
        FROM texts, (SELECT DISTINCT size FROM items WHERE size > 0)
    ), hits AS (
        SELECT doc_id, item_id, unnest(range(found.place, found.place + len(passage))) AS word
        FROM passages JOIN windows ON found.passage = windows.passage
    ), totals AS (
        SELECT doc_id, count(DISTINCT word) AS hit_words, count(DISTINCT item_id) AS hit_items,
            array_to_string(list_sort(list(DISTINCT item_id::VARCHAR)), ',') AS item_ids
        FROM hits GROUP BY doc_id
    )
    SELECT doc_id, len(words) AS n_words, coalesce(hit_words, 0) AS n_hit,
        coalesce(hit_items, 0) AS n_items, sha256(coalesce(item_ids, '')) AS items_sha256,
        n_hit > 0 AND 20 * n_hit >= n_words AS contaminated
    FROM texts LEFT JOIN totals USING (doc_id)"""
