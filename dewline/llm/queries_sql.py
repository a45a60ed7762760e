"""Brute-force DuckDB equivalents of the corpus queries that can be fully expressed in SQL."""

_LOWER = "translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"

WORD_PAIR_COMPONENTS = rf"""
    with recursive worded as (
        select doc_id, regexp_extract_all({_LOWER}, '[^\x20\x09-\x0D]+') as words from documents
    ), shingles as (
        select distinct doc_id, array_to_string(words[start:start + 1], ' ') as shingle
        from (select *, unnest(range(1, greatest(len(words), 2))) as start from worded)
        where len(words) > 0
    ), sizes as (
        select doc_id, count(shingle) as n from documents left join shingles using (doc_id)
        group by doc_id
    ), links as (
        select a, b
        from (
            select x.doc_id as a, y.doc_id as b, count(*) as shared
            from shingles x join shingles y using (shingle) group by all
        ) join sizes x on x.doc_id = a join sizes y on y.doc_id = b
        where 100 * shared >= 80 * (x.n + y.n - shared)
    ), reached as (
        select doc_id, doc_id as other from documents
        union select doc_id, b from reached join links on a = other
    )
    select doc_id, n as n_shingles, min(other) as component_id, doc_id = min(other) as kept
    from reached join sizes using (doc_id) group by doc_id, n
"""

ARCHIVED_PAGES = """
    with sized as (
        select page_id, strlen(payload) as payload_bytes, sha1(payload) as payload_digest,
               max(page_id) over (partition by payload) as last_page,
               payload_bytes >= 1000 and page_id < last_page as revisit
        from (select page_id, coalesce(html, '') as payload from pages)
    )
    select page_id, payload_bytes, payload_digest,
           if(revisit, 'revisit', 'response') as record_type,
           if(revisit, last_page, null) as refers_to
    from sized
"""

_WORDS = (
    rf"coalesce(regexp_extract_all({_LOWER}, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+'), [])"
)

BENCHMARK_HITS = f"""
    with items as (
        select item_id, {_WORDS} as words, least(len(words), 10) as n from benchmark
    ), windows as (
        select item_id, n, array_to_string(words[start:start + n - 1], ' ') as passage
        from (select *, unnest(range(1, len(words) - n + 2)) as start from items where n > 0)
    ), worded as (
        select doc_id, {_WORDS} as words from documents
    ), passages as (
        select doc_id, n, unnest(range(1, len(words) - n + 2)) as start,
               unnest([array_to_string(words[s:s + n - 1], ' ')
                       for s in range(1, len(words) - n + 2)]) as passage
        from worded, (select distinct n from windows)
    ), hits as (
        select doc_id, item_id::varchar as item, unnest(range(start, start + n)) as place
        from passages join windows using (passage, n)
    ), totals as (
        select doc_id, count(distinct place) as n_hit, count(distinct item) as n_items,
               string_agg(distinct item, ',' order by item) as listed
        from hits group by doc_id
    )
    select doc_id, len(words) as n_words, coalesce(n_hit, 0) as n_hit,
           coalesce(n_items, 0) as n_items, sha256(coalesce(listed, '')) as items_sha256,
           listed is not null as contaminated
    from worded left join totals using (doc_id)
"""
