-- Every physical line of the waiting files.
with files as (
    select *, string_split(content, chr(10)) as parts from inbox_files
),
lines as (
    select arrived_on, file_id, user_id, len(parts) as last,
        unnest(parts) as line, generate_subscripts(parts, 1) as place
    from files
)
select
    arrived_on,
    row_number() over (partition by arrived_on order by file_id, place) as line_no,
    user_id,
    trim(line, ' ' || chr(9) || chr(13)) as body,
    body != '' and not json_valid(body) as bad
from lines
where place < last or line != ''
