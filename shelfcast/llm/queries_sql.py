"""DuckDB reference SQL for the corpus queries, covering the columns that SQL can express."""

_CASES = "'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'"
_LOWERED = f"translate(coalesce(text, ''), {_CASES})"
_WORDS = rf"regexp_extract_all({_LOWERED}, '[^\x20\x09-\x0D]+')"

EXACT_DUPLICATES = f"""
SELECT doc_id, max(doc_id) OVER copies AS keep_id, count(*) OVER copies AS group_size,
       doc_id = keep_id AS kept, text_sha256
FROM (SELECT doc_id, sha256({_LOWERED}) AS text_sha256 FROM documents)
WINDOW copies AS (PARTITION BY text_sha256)"""

NEAR_DUPLICATE_GROUPS = f"""
WITH RECURSIVE
texts AS (SELECT doc_id, {_WORDS} AS words FROM documents),
shingles AS (
    SELECT DISTINCT doc_id,
           unnest([array_to_string(words[i : i + 4], ' ')
                   FOR i IN generate_series(1, greatest(len(words) - 4, 1))]) AS shingle
    FROM texts WHERE len(words) > 0),
sizes AS (
    SELECT doc_id, count(shingle) AS n_shingles
    FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY doc_id),
links AS (
    SELECT a, b
    FROM (SELECT x.doc_id AS a, y.doc_id AS b, count(*) AS common
          FROM shingles x JOIN shingles y USING (shingle) GROUP BY a, b)
    JOIN sizes x ON x.doc_id = a JOIN sizes y ON y.doc_id = b
    WHERE 100 * common >= 75 * (x.n_shingles + y.n_shingles - common)),
reach AS (
    SELECT doc_id, doc_id AS reached FROM documents
    UNION SELECT doc_id, b FROM reach JOIN links ON a = reached)
SELECT doc_id, n_shingles, min(reached) AS component_id
FROM reach JOIN sizes USING (doc_id) GROUP BY doc_id, n_shingles"""

URL_VERDICTS = f"""
WITH rules(site, start, verdict) AS (
    VALUES ('net', '/', 'block'), ('example.net', '/en/', 'allow'),
           ('example.com', '/de/', 'block'), ('org', '/fr/', 'allow')),
located AS (
    SELECT page_id,
           translate(regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1), {_CASES}) AS host,
           regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path
    FROM pages),
spellings AS (
    SELECT *, true AS as_written FROM located
    UNION ALL
    SELECT page_id, regexp_replace(host, '(?s)^.*@|[.]*(:[0-9]*)?$', '', 'g'),
           if(path = '', '/', path), false
    FROM located),
winners AS (
    SELECT page_id, as_written, site || start AS decided_by, verdict
    FROM spellings JOIN rules ON ends_with('.' || host, '.' || site) AND starts_with(path, start)
    QUALIFY row_number() OVER (
        PARTITION BY page_id ORDER BY as_written DESC, length(site || start) DESC) = 1)
SELECT page_id, host, path, if(as_written, decided_by, NULL) AS rule,
       coalesce(verdict, 'allow') AS verdict, decided_by
FROM located LEFT JOIN winners USING (page_id)"""

INFILLING_EXAMPLES = r"""
WITH drawn AS (
    SELECT doc_id, coalesce(text, '') AS whole,
           regexp_extract_all(whole, '[^\n]*\n|[^\n]+') AS lines, len(lines) AS n,
           [('0x' || sha256('7:' || doc_id)[8 * i + 1 : 8 * i + 8])::BIGINT FOR i IN range(4)] AS h,
           least(h[1] % (n + 1), h[2] % (n + 1)) AS first_cut,
           greatest(h[1] % (n + 1), h[2] % (n + 1)) AS second_cut
    FROM documents),
parted AS (
    SELECT *, CASE WHEN whole = '' OR regexp_matches(whole, '<[PSM]>') THEN 'plain'
                   WHEN h[4] % 100 < 50 THEN 'spm' ELSE 'psm' END AS form,
           coalesce(array_to_string(lines[:first_cut], ''), '') AS head,
           coalesce(array_to_string(lines[first_cut + 1 : second_cut], ''), '') AS middle,
           coalesce(array_to_string(lines[second_cut + 1 :], ''), '') AS tail
    FROM drawn)
SELECT doc_id, n, form, if(form = 'plain', NULL, length(head)) AS prefix_chars,
       if(form = 'plain', NULL, length(middle)) AS middle_chars,
       sha256(CASE form WHEN 'psm' THEN '<P>' || head || '<S>' || tail || '<M>' || middle
                        WHEN 'spm' THEN '<S>' || tail || '<P>' || head || '<M>' || middle
                        ELSE whole END) AS output_sha256,
       sha256(whole) AS restored_sha256
FROM parted"""
