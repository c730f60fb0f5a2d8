WITH RECURSIVE comparable AS (
    SELECT vec_id, label, embedding::DOUBLE[] AS vector
    FROM embeddings
    WHERE len(list_filter(embedding, lambda x: isfinite(x))) = len(embedding)
      AND len(list_filter(embedding, lambda x: x <> 0)) > 0
), links AS (
    SELECT one.vec_id, other.vec_id AS partner
    FROM comparable one
    JOIN comparable other ON one.label = other.label AND one.vec_id <> other.vec_id
    WHERE list_cosine_similarity(one.vector, other.vector) >= 0.93
), reached AS (
    SELECT vec_id, vec_id AS target FROM embeddings
    UNION
    SELECT reached.vec_id, partner FROM reached JOIN links ON links.vec_id = target
)
SELECT vec_id,
       (SELECT count(*) FROM links WHERE links.vec_id = reached.vec_id) AS n_links,
       min(target) AS component_id,
       vec_id = min(target) AS kept
FROM reached
GROUP BY vec_id
