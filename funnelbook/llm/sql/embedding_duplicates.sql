-- Compares every pair of usable vectors.
with recursive
usable as materialized (
    select vec_id, embedding::double[] as vector
    from embeddings
    where len(list_filter(embedding, lambda value: isfinite(value))) = len(embedding)
        and len(list_filter(embedding, lambda value: value != 0)) > 0
),
links as materialized (
    select a.vec_id as one, b.vec_id as other
    from usable as a join usable as b on len(a.vector) = len(b.vector) and a.vec_id != b.vec_id
    where list_cosine_similarity(a.vector, b.vector) >= 0.95
),
reached (vec_id, via) as (
    select vec_id, vec_id from embeddings
    union
    select vec_id, other from reached join links on via = one
)
select
    vec_id,
    (select count(*) from links where one = vec_id) as n_links,
    min(via) as component_id,
    vec_id = min(via) as kept
from reached
group by vec_id
