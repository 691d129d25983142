-- Compares every pair of documents that share a shingle.
with recursive
worded as (
    select
        doc_id,
        regexp_extract_all(
            translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[^\x20\x09-\x0D]+'
        ) as words
    from documents
),
placed as (
    select doc_id, len(words) as n_words, unnest(words) as word, generate_subscripts(words, 1) as place from worded
),
shingles as materialized (
    select distinct doc_id, shingle
    from (
        select
            *,
            string_agg(word, ' ') over (partition by doc_id order by place rows between current row and 4 following)
                as shingle
        from placed
    )
    where place <= greatest(n_words - 4, 1)
),
sizes as (select doc_id, count(shingle) as n_shingles from documents left join shingles using (doc_id) group by all),
links as materialized (
    select one, other
    from (
        select a.doc_id as one, b.doc_id as other, count(*) as shared
        from shingles as a join shingles as b using (shingle)
        group by all
    )
    join sizes as a on a.doc_id = one
    join sizes as b on b.doc_id = other
    where 100 * shared >= 85 * (a.n_shingles + b.n_shingles - shared)
),
reached (doc_id, via) as (
    select doc_id, doc_id from documents
    union
    select doc_id, other from reached join links on via = one
)
select doc_id, n_shingles, min(via) as component_id, doc_id = min(via) as kept
from reached join sizes using (doc_id)
group by doc_id, n_shingles
