WITH RECURSIVE vectors AS MATERIALIZED (
    SELECT vec_id, label, embedding::DOUBLE[] AS vector
    FROM embeddings
    WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)
        AND len([x FOR x IN embedding IF x <> 0]) > 0
), pairs AS MATERIALIZED (
    SELECT one.vec_id, other.vec_id AS partner, one.vector AS own, other.vector AS theirs
    FROM vectors AS one JOIN vectors AS other
        ON one.label = other.label AND len(one.vector) = len(other.vector) AND one.vec_id <> other.vec_id
), links AS (
    SELECT vec_id, partner FROM pairs WHERE list_cosine_similarity(own, theirs) >= 0.98
), reached(vec_id, root) AS (
    SELECT vec_id, vec_id FROM embeddings
    UNION
    SELECT partner, root FROM reached JOIN links USING (vec_id)
)
SELECT vec_id, (SELECT count(*) FROM links WHERE links.vec_id = reached.vec_id) AS n_links,
    min(root) AS component_id, vec_id = min(root) AS kept
FROM reached
GROUP BY vec_id
