"""DuckDB equivalents of ``jobs`` and ``model_jobs``, limited to the results and columns expressible in SQL."""

from string import ascii_lowercase, ascii_uppercase

_LOWERCASE_TEXT = (
    f"translate(coalesce(text, ''), '{ascii_uppercase}', '{ascii_lowercase}')"
)
_WORDS = rf"regexp_extract_all({_LOWERCASE_TEXT}, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+')"

CONTAMINATION = f"""
WITH items AS (SELECT item_id::VARCHAR AS item_id, {_WORDS} AS words, least(len(words), 10) AS width FROM benchmark),
docs AS (SELECT doc_id, {_WORDS} AS words FROM documents),
windows AS (
    SELECT item_id, unnest(list_transform(range(1, len(words) - width + 2), lambda i: words[i:i + width - 1])) AS phrase
    FROM items WHERE width > 0),
stretches AS (
    SELECT doc_id, width, unnest(range(1, len(words) - width + 2)) AS start,
           unnest(list_transform(range(1, len(words) - width + 2), lambda i: words[i:i + width - 1])) AS phrase
    FROM (SELECT *, unnest((SELECT list(DISTINCT width) FROM items WHERE width > 0)) AS width FROM docs)),
hits AS (
    SELECT doc_id, count(DISTINCT word) AS n_hit, list_sort(list(DISTINCT item_id)) AS item_ids
    FROM (SELECT doc_id, item_id, unnest(range(start, start + width)) AS word
          FROM stretches JOIN windows USING (phrase))
    GROUP BY doc_id)
SELECT doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit, coalesce(len(item_ids), 0) AS n_items,
       sha256(coalesce(array_to_string(item_ids, ','), '')) AS items_sha256, n_hit IS NOT NULL AS contaminated
FROM docs LEFT JOIN hits USING (doc_id)"""

MIX_TARGETS = r"""
WITH RECURSIVE docs AS (
    SELECT doc_id, source, len(regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+')) AS size FROM documents),
sources AS (
    SELECT source, sum(size)::BIGINT AS source_size,
           [1, 5, 2][1 + row_number() OVER (ORDER BY source NULLS LAST) % 3] AS weight
    FROM docs GROUP BY source),
levels(step, level) AS (
    SELECT 0, 0::DOUBLE
    UNION ALL
    SELECT step + 1, (SELECT (1.5 * sum(source_size) - sum(IF(weight * level >= 2 * source_size, 2 * source_size, 0)))
                             / nullif(sum(IF(weight * level >= 2 * source_size, 0, weight)), 0) FROM sources)
    FROM levels WHERE step < (SELECT count(*) FROM sources))
SELECT doc_id, size, source_size, least(weight * (SELECT max(level) FROM levels), 2 * source_size) AS target
FROM docs JOIN sources ON docs.source IS NOT DISTINCT FROM sources.source"""

CAPTURED_PAYLOADS = """
SELECT page_id, payload_bytes, payload_digest, IF(refers_to IS NULL, 'response', 'revisit') AS record_type, refers_to
FROM (SELECT page_id, strlen(coalesce(html, '')) AS payload_bytes, sha256(coalesce(html, '')) AS payload_digest,
             IF(payload_bytes >= 100, nullif(min(page_id) OVER (PARTITION BY html), page_id), NULL) AS refers_to
      FROM pages)"""

NEXT_DOCUMENTS = """
SELECT doc_id, length(coalesce(text, '')) AS n_chars,
       coalesce(lead(doc_id) OVER (ORDER BY doc_id DESC), max(doc_id) OVER ()) AS next_id
FROM documents"""

GRID_DEVIATIONS = """
WITH points AS (
    SELECT vec_id, list_transform(embedding, lambda c: floor(64 * c::DOUBLE)::BIGINT + 1000000) AS x
    FROM embeddings WHERE len(list_filter(embedding, lambda c: isfinite(c))) = len(embedding)),
sums AS (
    SELECT place, count(*) AS n, sum(entry) AS total
    FROM (SELECT unnest(x) AS entry, generate_subscripts(x, 1) AS place FROM (SELECT DISTINCT x FROM points))
    GROUP BY place)
SELECT vec_id, n, sum((n * entry - total) * (n * entry - total))::BIGINT AS deviation
FROM (SELECT vec_id, unnest(x) AS entry, generate_subscripts(x, 1) AS place FROM points) JOIN sums USING (place)
GROUP BY vec_id, n"""

BEST_DOCUMENTS = f"""
WITH postings AS (
    SELECT doc_id, term, count(*) AS tf FROM (SELECT doc_id, unnest({_WORDS}) AS term FROM documents) GROUP BY ALL),
lengths AS (SELECT doc_id, sum(tf) AS n FROM postings GROUP BY doc_id),
factors AS (SELECT doc_id, 25 + 75 * n * count(*) OVER () // sum(n) OVER () AS m FROM lengths),
weights AS (
    SELECT term, floor(1000 * ln((2 * (SELECT count(*) FROM lengths) + 2) / (2 * count(*) + 1)))::BIGINT AS w
    FROM postings GROUP BY term),
scores AS (
    SELECT item_id, doc_id, sum(w * (1000000000 * tf // (1000 * tf + 8 * m)))::BIGINT AS score
    FROM (SELECT item_id, unnest({_WORDS}) AS term FROM (SELECT DISTINCT item_id, text FROM benchmark))
    JOIN weights USING (term) JOIN postings USING (term) JOIN factors USING (doc_id)
    GROUP BY item_id, doc_id)
SELECT item_id, (row_number() OVER (PARTITION BY item_id ORDER BY score DESC, doc_id))::INTEGER AS rank, doc_id, score
FROM scores WHERE score > 0 QUALIFY rank <= 10"""
