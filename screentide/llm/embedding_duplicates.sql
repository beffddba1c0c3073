WITH RECURSIVE vectors AS MATERIALIZED (
    SELECT row_number() OVER () AS place, vec_id, label, embedding::DOUBLE[] AS vector
    FROM embeddings
), usable AS (
    SELECT * FROM vectors
    WHERE len(list_filter(vector, lambda x: isfinite(x))) = len(vector)
      AND len(list_filter(vector, lambda x: x != 0)) > 0
), links AS MATERIALIZED (
    SELECT one.place, other.place AS linked
    FROM usable one JOIN usable other ON one.label = other.label AND one.place != other.place
    WHERE CASE WHEN len(one.vector) = len(other.vector)
        THEN list_cosine_similarity(one.vector, other.vector) >= 0.93 END
), reached AS (
    SELECT place, vec_id FROM vectors
    UNION
    SELECT links.linked, reached.vec_id FROM reached JOIN links USING (place)
)
SELECT vec_id,
    (SELECT count(*) FROM links WHERE links.place = vectors.place) AS n_links,
    component_id,
    vec_id IS NOT DISTINCT FROM component_id AS kept
FROM vectors JOIN (SELECT place, min(vec_id) AS component_id FROM reached GROUP BY place) USING (place)
