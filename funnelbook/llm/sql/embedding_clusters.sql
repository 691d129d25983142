with recursive points as (
    select vec_id, list_transform(embedding, lambda x: floor(64 * x::double)::bigint) as point
    from embeddings
    where len(embedding) = 64 and len(list_filter(embedding, lambda x: isfinite(x))) = 64
),
drawn as (select row_number() over (order by sha256('1:' || vec_id), point)::int - 1 as cluster, point from points),
-- Each step holds its centroids in one list, and every vector's distances to them follow from that.
steps(step, centroids) as (
    select 0, list(point order by cluster) from drawn where cluster < 16
    union all
    (
        with distances as (
            select *, list_transform(
                centroids, lambda c: list_sum(list_transform(c, lambda y, i: (point[i] - y) * (point[i] - y)))
            ) as apart
            from steps, points
            where step < 3
        ),
        totals as (
            select step, centroids, list_position(apart, list_min(apart)) as place, i, sum(point[i]) as total, count(*) as n
            from distances, range(1, 65) as dimensions(i)
            group by all
        ),
        means as (
            select step, centroids, place, list(((total - (total % n + n) % n) // n)::bigint order by i) as mean
            from totals
            group by all
        ),
        moved as (select step, centroids, list(place) as places, list(mean) as all_means from means group by all)
        select step + 1, list_transform(centroids, lambda c, place: coalesce(all_means[list_position(places, place)], c))
        from moved
    )
),
distances as (
    select *, list_transform(
        centroids, lambda c: list_sum(list_transform(c, lambda y, i: (point[i] - y) * (point[i] - y)))
    ) as apart
    from steps, points
    where step = 3
),
members as (
    select *, list_min(apart)::bigint as distance, list_position(apart, list_min(apart)) - 1 as cluster from distances
)
select
    vec_id,
    cluster,
    distance,
    sum(distance) over (partition by cluster)::bigint as cluster_inertia,
    sum(distance) over ()::bigint as inertia,
    sha256(array_to_string(centroids[cluster + 1], ',')) as centroid_sha256
from members
