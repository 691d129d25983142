-- Counts every window of 200 bytes.
with
texts as (select doc_id, encode(coalesce(text, '')) as bytes from documents),
places as materialized (
    select
        doc_id,
        place,
        hex(bytes[place:place]) as digits,
        if(place + 199 <= octet_length(bytes), md5_number(bytes[place:place + 199]), null) as digest
    from (select *, unnest(generate_series(1, octet_length(bytes))) as place from texts)
),
repeated as (select digest, true as is_repeated from places group by digest having count(*) > 1),
covered as (
    select
        doc_id,
        place,
        digits,
        count(is_repeated) over (by_place rows between 199 preceding and current row) > 0 as is_removed,
        count(is_repeated) over (by_place rows between 200 preceding and 1 preceding) > 0 as follows_removed
    from places left join repeated using (digest)
    window by_place as (partition by doc_id order by place)
)
select
    doc_id,
    count(place) as n_bytes,
    count(*) filter (is_removed) as n_removed,
    count(*) filter (is_removed and not follows_removed) as n_spans,
    sha256(unhex(coalesce(string_agg(digits, '' order by place) filter (not is_removed), ''))) as kept_sha256
from texts left join covered using (doc_id)
group by doc_id
