"""DuckDB equivalents of the corpus jobs that can be expressed in SQL."""

NEAR_DUPLICATE_GROUPS_SQL = r"""
with recursive words as (
    select doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[^\x20\x09-\x0D]+'
    ) as word
    from documents
), shingles as (
    select distinct doc_id, unnest(
        list_transform(range(1, greatest(len(word) - 3, 2)), lambda i: array_to_string(word[i:i + 4], ' '))
    ) as run
    from words where len(word) > 0
), sizes as (
    select doc_id, count(run) as n_shingles from documents left join shingles using (doc_id) group by doc_id
), shared as (
    select a.doc_id as one, b.doc_id as other, count(*) as common
    from shingles a join shingles b on a.run = b.run and a.doc_id != b.doc_id group by all
), links as (
    select one, other from shared join sizes a on a.doc_id = one join sizes b on b.doc_id = other
    where 100 * common >= 75 * (a.n_shingles + b.n_shingles - common)
), reached as (
    select doc_id, doc_id as found from documents
    union
    select doc_id, other from reached join links on one = found
)
select doc_id, n_shingles, min(found) as component_id, min(found) = doc_id as kept
from sizes join reached using (doc_id) group by doc_id, n_shingles
"""
