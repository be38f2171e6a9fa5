WITH RECURSIVE
usable AS (
    SELECT vec_id, label, embedding::DOUBLE[] AS v
    FROM embeddings
    WHERE len(list_filter(embedding, lambda x: x IS NULL OR NOT isfinite(x))) = 0
        AND len(list_filter(embedding, lambda x: x <> 0)) > 0),
links AS (
    SELECT a.vec_id AS one, b.vec_id AS other
    FROM usable a JOIN usable b ON a.label = b.label AND len(a.v) = len(b.v)
    WHERE a.vec_id <> b.vec_id AND list_cosine_similarity(a.v, b.v) >= 0.98),
degrees AS (SELECT one AS vec_id, count(*) AS n FROM links GROUP BY one),
reach(vec_id, reached) AS (
    SELECT vec_id, vec_id FROM embeddings
    UNION
    SELECT vec_id, other FROM reach JOIN links ON one = reached)
SELECT vec_id, coalesce(any_value(n), 0) AS n_links, min(reached) AS component_id,
    vec_id = min(reached) AS kept
FROM reach LEFT JOIN degrees USING (vec_id)
GROUP BY vec_id
