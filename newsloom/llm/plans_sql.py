"""DuckDB reference queries that reproduce the leading columns of the same-named corpus plans."""

_COMPONENTS = """
reached(node, component) AS (
    SELECT a, a FROM links
    UNION
    SELECT b, component FROM reached JOIN links ON a = node WHERE component < b
), components AS (
    SELECT node, min(component) AS component FROM reached GROUP BY node
), degrees AS (
    SELECT a AS node, count(*) AS degree FROM links GROUP BY a
)"""

SHINGLE_DUPLICATES = rf"""
WITH RECURSIVE texts AS (
    SELECT doc_id, regexp_extract_all(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x20\x09-\x0D]+') AS words
    FROM documents
), shingles AS (
    SELECT DISTINCT doc_id, array_to_string(words[place : place + 4], ' ') AS shingle
    FROM texts, unnest(range(1, greatest(len(words) - 4, 1) + 1)) AS places(place)
    WHERE len(words) > 0
), sizes AS (
    SELECT doc_id, count(*) AS size FROM shingles GROUP BY doc_id
), common AS (
    SELECT x.doc_id AS a, y.doc_id AS b, count(*) AS shared
    FROM shingles x JOIN shingles y ON x.shingle = y.shingle AND x.doc_id <> y.doc_id
    GROUP BY ALL
), links AS (
    SELECT a, b, 2 * shared = x.size + y.size AS equal
    FROM common JOIN sizes x ON x.doc_id = a JOIN sizes y ON y.doc_id = b
    WHERE 100 * shared >= 80 * (x.size + y.size - shared)
), {_COMPONENTS}
SELECT doc_id, coalesce(size, 0) AS n_shingles, coalesce(component, doc_id) AS component_id,
    least(doc_id, (SELECT min(b) FROM links WHERE a = doc_id AND equal)) AS set_id
FROM documents LEFT JOIN sizes USING (doc_id)
LEFT JOIN components ON node = doc_id
"""

EMBEDDING_DUPLICATES = f"""
WITH RECURSIVE vectors AS MATERIALIZED (
    SELECT vec_id, CAST(embedding AS DOUBLE[]) AS vector FROM embeddings
    WHERE list_count(embedding) = len(embedding) AND isfinite(list_sum(embedding))
        AND (list_min(embedding) < 0 OR list_max(embedding) > 0)
), links AS (
    SELECT x.vec_id AS a, y.vec_id AS b FROM vectors x JOIN vectors y
    ON x.vec_id <> y.vec_id AND list_cosine_similarity(x.vector, y.vector) >= 0.9
), {_COMPONENTS}
SELECT vec_id, coalesce(degree, 0) AS n_links, coalesce(component, vec_id) AS component_id,
    vec_id = component_id AS kept
FROM embeddings LEFT JOIN (components JOIN degrees USING (node)) ON node = vec_id
"""

# Water-filling: the level (words per unit weight) is the maximum over all ways to cap the
# smallest sources.
SOURCE_MIX = r"""
WITH sizes AS (
    SELECT doc_id, source, len(regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+')) AS size
    FROM documents
), sources AS (
    SELECT source, CAST(sum(size) AS BIGINT) AS source_size,
        [3, 1, 2][(row_number() OVER (ORDER BY source NULLS LAST) - 1) % 3 + 1] AS weight
    FROM sizes GROUP BY source
), levels AS (
    SELECT (2 * sum(source_size) OVER unfilled - 0.5 * sum(source_size) OVER ())
        / sum(weight) OVER unfilled AS level
    FROM sources WINDOW unfilled AS (ORDER BY source_size / weight DESC)
)
SELECT doc_id, size, source_size,
    least(weight * (SELECT max(level) FROM levels), 2 * source_size) AS target
FROM sizes JOIN sources ON sizes.source IS NOT DISTINCT FROM sources.source
"""

SOURCE_DIVERGENCE = r"""
WITH texts AS MATERIALIZED (
    SELECT row_number() OVER () AS doc, coalesce(lang, '') AS lang, coalesce(source, '') AS source,
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS text
    FROM documents
), words AS (
    SELECT doc, lang, source,
        unnest(regexp_extract_all(text, '[^\x00-\x40\x5B-\x60\x7B-\x7F]+')) AS term
    FROM texts
), kept AS (
    SELECT lang, term, count(*) AS in_lang FROM words GROUP BY ALL HAVING count(DISTINCT doc) >= 10
), counts AS (
    SELECT lang, source, term, in_lang, count(doc) AS in_group
    FROM (SELECT DISTINCT lang, source FROM texts) JOIN kept USING (lang)
    LEFT JOIN words USING (lang, source, term) GROUP BY ALL
), shares AS (
    SELECT lang, source, term, in_group,
        1 + 1000000000::HUGEINT * (in_group + 2) // sum(in_group + 2) OVER own AS p,
        1 + 1000000000::HUGEINT * (in_lang + 2) // sum(in_lang + 2) OVER own AS q
    FROM counts WINDOW own AS (PARTITION BY lang, source)
    UNION ALL
    SELECT DISTINCT lang, source, '', 0, 1, 1 FROM texts
), valued AS (
    SELECT lang, x.source, 'pair' AS part, y.source AS item,
        sum((x.p - y.p) * (x.p - y.p) // (x.p + y.p)) AS value
    FROM shares x JOIN shares y USING (lang, term) WHERE x.source <> y.source GROUP BY ALL
    UNION ALL
    SELECT lang, source, 'term', term, (p - q) * (p - q) // (p + q)
    FROM shares WHERE in_group > 0 AND p > q
)
SELECT lang, source, part, item, value::BIGINT AS value,
    (row_number() OVER (PARTITION BY lang, source, part ORDER BY value DESC, item))::INT AS rank
FROM valued QUALIFY part = 'pair' OR rank <= 10
"""
