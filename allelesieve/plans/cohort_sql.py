"""Reference SQL (DuckDB dialect) for the cohort-table jobs in ``cohort.py``.

Each constant states what one job returns, over the input tables registered
as views under their own names. They are a second, independent statement
of the same rules, used by the tests to check the Spark jobs.
"""

from __future__ import annotations

TAB = "chr(9)"


def info_text(info: str, key: str) -> str:
    """First value of ``key`` in a ``;``-joined INFO string; NULL when absent."""
    return (
        f"CASE WHEN regexp_matches({info}, '(?:^|;){key}=') "
        f"THEN regexp_extract({info}, '(?:^|;){key}=([^;]*)', 1) END"
    )


def per_alt(value: str) -> str:
    parts = f"string_split({value}, ',')"
    return f"CASE WHEN len({parts}) = n_alts THEN {parts}[alt_idx] WHEN len({parts}) = 1 THEN {parts}[1] END"


def as_double(text: str) -> str:
    return f"COALESCE(TRY_CAST({text} AS DOUBLE), 0.0)"


def as_long(text: str) -> str:
    return f"COALESCE(CAST(trunc(TRY_CAST({text} AS DOUBLE)) AS BIGINT), 0)"


# Every cohort line times each ALT, with the ALT list, its size and position.
ALLELES_CTE = """
alleles AS (
  SELECT shard_id, line_no, chrom, pos, id, ref, qual, filter, info, format, calls,
         alt AS alts, len(string_split(alt, ',')) AS n_alts,
         unnest(string_split(alt, ',')) AS alt,
         CAST(generate_subscripts(string_split(alt, ','), 1) AS INTEGER) AS alt_idx
  FROM cohort_records WHERE alt <> '.'
)"""

# Sample names per shard, in column order (0-based index).
SAMPLE_INDEX_CTE = f"""
sample_index AS (
  SELECT shard_id, CAST(generate_subscripts(names, 1) - 1 AS INTEGER) AS sample_idx, unnest(names) AS sample
  FROM (SELECT shard_id, string_split(sample_line, {TAB})[10:] AS names FROM cohort_shards)
)"""

# One row per line and cell, with the cell's fields and the FORMAT keys.
CELLS_CTE = f"""
cells AS (
  SELECT r.shard_id, r.line_no, r.chrom, r.pos, r.ref, r.alt, r.format,
         CAST(generate_subscripts(string_split(r.calls, {TAB}), 1) - 1 AS INTEGER) AS sample_idx,
         string_split(unnest(string_split(r.calls, {TAB})), ':') AS fields,
         string_split(r.format, ':') AS keys
  FROM cohort_records r
), named AS (
  SELECT c.*, s.sample, c.fields[list_position(c.keys, 'GT')] AS gt_text,
         c.fields[list_position(c.keys, 'AD')] AS ad_text, list_position(c.keys, 'AD') IS NOT NULL AS ad_listed,
         c.fields[list_position(c.keys, 'GQ')] AS gq_text, c.fields[list_position(c.keys, 'PS')] AS ps_text,
         c.fields[list_position(c.keys, 'RGQ')] AS rgq_text, c.fields[list_position(c.keys, 'FT')] AS ft_text
  FROM cells c JOIN sample_index s ON s.shard_id = c.shard_id AND s.sample_idx = c.sample_idx
)"""


def printed_gt(gt: str) -> str:
    alleles = f"regexp_split_to_array({gt}, '[/|]')"
    return (
        f"CASE WHEN {gt} IS NULL OR {gt} = '' THEN '' "
        f"WHEN len(list_filter({alleles}, lambda a: a <> '.' AND a <> '')) = 0 THEN './.' "
        f"WHEN contains({gt}, '|') THEN array_to_string({alleles}, '|') "
        f"ELSE array_to_string({alleles}, '/') END"
    )


SAMPLE_COLUMNS = f"""
  {printed_gt('gt_text')} AS gt,
  CASE WHEN ad_listed THEN list_transform(string_split(COALESCE(ad_text, '.'), ','),
                                          lambda x: COALESCE(TRY_CAST(x AS BIGINT), 0))
       ELSE []::BIGINT[] END AS ad,
  {as_long('gq_text')} AS gq, {as_long('ps_text')} AS ps, {as_long('rgq_text')} AS rgq,
  COALESCE(ft_text, '') AS ft"""

VARIANT_TABLE_SQL = f"""
WITH {ALLELES_CTE}
SELECT shard_id, line_no, alt_idx, chrom, pos, ref, alt,
  {as_double(per_alt(info_text('info', 'AF')))} AS AF,
  {as_long(f"CASE WHEN len(string_split({info_text('info', 'AN')}, ',')) = 1 THEN {info_text('info', 'AN')} END")} AS AN,
  {as_long(per_alt(info_text('info', 'AC')))} AS AC,
  {as_long(per_alt(info_text('info', 'QUALapprox')))} AS QUALapprox,
  {as_long(per_alt(info_text('info', 'AS_QUALapprox')))} AS AS_QUALapprox,
  {as_double(per_alt(info_text('info', 'SCORE')))} AS SCORE
FROM alleles
"""

SAMPLE_TABLE_DENSE_SQL = f"""
WITH {SAMPLE_INDEX_CTE}, {CELLS_CTE.strip()}
SELECT shard_id, line_no, sample, {SAMPLE_COLUMNS}
FROM named
"""

SAMPLE_TABLE_SPARSE_SQL = f"""
WITH {SAMPLE_INDEX_CTE}, {CELLS_CTE.strip()}
SELECT shard_id, line_no, sample, {printed_gt('gt_text')} AS gt,
  CASE WHEN ad_listed THEN list_transform(string_split(COALESCE(ad_text, '.'), ','),
                                          lambda x: COALESCE(TRY_CAST(x AS BIGINT), 0))
       ELSE []::BIGINT[] END AS ad,
  {as_long('gq_text')} AS gq
FROM named
WHERE len(list_filter(regexp_split_to_array(gt_text, '[/|]'), lambda a: TRY_CAST(a AS INTEGER) > 0)) > 0
"""

# GT alleles of every cell of a line, as lists of tokens (NULL when no GT).
LINE_GTS = f"""list_transform(string_split(calls, {TAB}),
    lambda c: CASE WHEN string_split(c, ':')[list_position(string_split(format, ':'), 'GT')] IN ('')
                   THEN NULL
                   ELSE regexp_split_to_array(string_split(c, ':')[list_position(string_split(format, ':'), 'GT')], '[/|]') END)"""

ALLELE_COUNTS_CTE = f"""
counted AS (
  SELECT a.*, {LINE_GTS} AS gts FROM alleles a
), tallies AS (
  SELECT shard_id, line_no, alt_idx, chrom, pos, ref, alt,
    CAST(len(list_filter(gts, lambda g: list_contains(g, CAST(alt_idx AS VARCHAR)))) AS BIGINT) AS carrier_count,
    CAST(len(list_filter(gts, lambda g: len(list_filter(g, lambda x: x <> '.' AND x <> '')) > 0)) AS BIGINT) AS called_samples,
    CAST(COALESCE(list_sum(list_transform(gts, lambda g: len(list_filter(g, lambda x: x = CAST(alt_idx AS VARCHAR))))), 0) AS BIGINT) AS allele_count,
    CAST(COALESCE(list_sum(list_transform(gts, lambda g: len(list_filter(g, lambda x: x <> '.' AND x <> '')))), 0) AS BIGINT) AS called_alleles
  FROM counted
), totals AS (
  SELECT shard_id, CAST(len(string_split(sample_line, {TAB})) - 9 AS BIGINT) AS total_samples FROM cohort_shards
)"""

ALLELE_PREVALENCE_SQL = f"""
WITH {ALLELES_CTE}, {ALLELE_COUNTS_CTE.strip()}
SELECT t.shard_id, t.line_no, t.alt_idx, t.chrom, t.pos, t.ref, t.alt, t.carrier_count, s.total_samples,
       t.called_samples, t.allele_count
FROM tallies t LEFT JOIN totals s ON s.shard_id = t.shard_id
"""

ALLELE_FREQUENCY_SQL = f"""
WITH {ALLELES_CTE}, {ALLELE_COUNTS_CTE.strip()}
SELECT shard_id, line_no, alt_idx, called_alleles,
  CASE WHEN called_alleles > 0 THEN allele_count / called_alleles END AS allele_freq,
  CASE WHEN called_samples > 0 THEN carrier_count / called_samples END AS carrier_rate
FROM tallies
"""

MULTIALLELIC_SITE_SUMMARY_SQL = """
SELECT shard_id, CAST(CASE WHEN alt = '.' THEN 0 ELSE len(string_split(alt, ',')) END AS INTEGER) AS n_alts,
       CAST(count(*) AS BIGINT) AS lines,
       CAST(count(*) FILTER (WHERE alt <> '.' AND list_contains(string_split(alt, ','), '*')) AS BIGINT) AS star_lines
FROM cohort_records GROUP BY ALL
"""

SHARD_SAMPLE_INDEX_SQL = f"""
WITH {SAMPLE_INDEX_CTE}
SELECT shard_id, sample_idx, sample FROM sample_index
"""

HEADER_FIELD_SPEC_SQL = """
WITH lines AS (
  SELECT shard_id, unnest(string_split(header, chr(10))) AS text,
         generate_subscripts(string_split(header, chr(10)), 1) AS n
  FROM cohort_shards
), decl AS (
  SELECT shard_id, n, CASE WHEN starts_with(text, '##INFO=<') THEN 'INFO' ELSE 'FORMAT' END AS kind,
         regexp_extract(text, '[<,]ID=([^,>]*)', 1) AS field,
         regexp_extract(text, '[<,]Number=([^,>]*)', 1) AS number,
         regexp_extract(text, '[<,]Type=([^,>]*)', 1) AS type
  FROM lines WHERE starts_with(text, '##INFO=<') OR starts_with(text, '##FORMAT=<')
)
SELECT shard_id, kind, field, arg_min(number, n) AS number, arg_min(type, n) AS type
FROM decl GROUP BY shard_id, kind, field
"""

SAMPLE_LISTS_CTE = f"""
lists AS (
  SELECT shard_id, array_to_string(string_split(sample_line, {TAB})[10:], {TAB}) AS list_key,
         array_to_string(list_sort(string_split(sample_line, {TAB})[10:]), {TAB}) AS set_key
  FROM cohort_shards
), cohort_list AS (
  SELECT list_key, set_key FROM lists GROUP BY list_key, set_key
  ORDER BY count(*) DESC, min(shard_id) ASC LIMIT 1
), checked AS (
  SELECT l.shard_id, l.list_key = c.list_key AS matches, l.set_key = c.set_key AS same_set
  FROM lists l CROSS JOIN cohort_list c
)"""

SAMPLE_LIST_CHECK_SQL = f"""
WITH {SAMPLE_LISTS_CTE}
SELECT shard_id, matches, same_set FROM checked
"""

CONCAT_SHARDS_SQL = f"""
WITH {SAMPLE_LISTS_CTE}
SELECT r.shard_id, r.line_no, r.chrom, r.pos, r.ref, r.alt, r.info, r.format, r.calls
FROM cohort_records r JOIN checked c ON c.shard_id = r.shard_id AND c.matches
"""

RECORD_LINE_VALIDATION_SQL = f"""
WITH checked AS (
  SELECT r.shard_id, r.line_no,
    CASE WHEN s.shard_id IS NOT NULL
              AND CASE WHEN r.calls = '' THEN 0 ELSE len(string_split(r.calls, {TAB})) END
                  <> len(string_split(s.sample_line, {TAB})) - 9 THEN 'cell_count' END AS c1,
    CASE WHEN s.shard_id IS NULL THEN 'no_shard' END AS c2,
    CASE WHEN r.pos < max(r.pos) OVER (PARTITION BY r.shard_id, r.chrom ORDER BY r.line_no
                                       RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) THEN 'unsorted' END AS c3,
    CASE WHEN min(r.line_no) OVER (PARTITION BY r.shard_id, r.chrom, r.pos, r.id, r.ref, r.alt, r.qual, r.filter,
                                   r.info, r.format, r.calls) < r.line_no THEN 'repeat' END AS c4,
    CASE WHEN r.pos < 1 THEN 'bad_pos' END AS c5,
    CASE WHEN NOT starts_with(r.format, 'GT') THEN 'gt_first' END AS c6
  FROM cohort_records r LEFT JOIN cohort_shards s ON s.shard_id = r.shard_id
)
SELECT shard_id, line_no, list_sort(list_filter([c1, c2, c3, c4, c5, c6], lambda c: c IS NOT NULL)) AS problems
FROM checked WHERE coalesce(c1, c2, c3, c4, c5, c6) IS NOT NULL
"""

SPLIT_RECODE = """CASE WHEN {gt} IS NULL THEN '' ELSE array_to_string(list_transform(
    range(1, len(regexp_split_to_array({gt}, '[/|]')) + 1),
    lambda i: CASE WHEN i = 1 THEN '' ELSE regexp_extract_all({gt}, '[/|]')[i - 1] END
              || CASE WHEN regexp_split_to_array({gt}, '[/|]')[i] = CAST(alt_idx AS VARCHAR) THEN '1'
                      WHEN regexp_matches(regexp_split_to_array({gt}, '[/|]')[i], '^[0-9]+$')
                           AND regexp_split_to_array({gt}, '[/|]')[i] <> '0' THEN '0'
                      ELSE regexp_split_to_array({gt}, '[/|]')[i] END), '') END"""

SPLIT_DEPTHS = """CASE WHEN {ad} IS NULL THEN []::BIGINT[]
  ELSE [COALESCE(TRY_CAST(string_split({ad}, ',')[1] AS BIGINT), 0),
        COALESCE(TRY_CAST(string_split({ad}, ',')[alt_idx + 1] AS BIGINT), 0)] END"""

SPLIT_MULTIALLELIC_SQL = f"""
WITH {ALLELES_CTE}
SELECT shard_id, line_no, alt_idx, chrom, pos, ref, alt,
  list_transform(string_split(calls, {TAB}), lambda c: {SPLIT_RECODE.format(gt="string_split(c, ':')[list_position(string_split(format, ':'), 'GT')]")}) AS gts,
  list_transform(string_split(calls, {TAB}), lambda c: {SPLIT_DEPTHS.format(ad="string_split(c, ':')[list_position(string_split(format, ':'), 'AD')]")}) AS ad
FROM alleles
"""

SAMPLE_CALL_RATE_SQL = f"""
WITH {SAMPLE_INDEX_CTE}, cells AS (
  SELECT r.shard_id, CAST(generate_subscripts(string_split(r.calls, {TAB}), 1) - 1 AS INTEGER) AS sample_idx,
         string_split(unnest(string_split(r.calls, {TAB})), ':')[list_position(string_split(r.format, ':'), 'GT')] AS gt
  FROM cohort_records r
), flagged AS (
  SELECT c.shard_id, s.sample,
         COALESCE(len(list_filter(regexp_split_to_array(NULLIF(c.gt, ''), '[/|]'), lambda a: a <> '.' AND a <> '')) > 0, false) AS called,
         COALESCE(len(list_filter(regexp_split_to_array(NULLIF(c.gt, ''), '[/|]'), lambda a: TRY_CAST(a AS INTEGER) > 0)) > 0, false) AS non_ref
  FROM cells c JOIN sample_index s ON s.shard_id = c.shard_id AND s.sample_idx = c.sample_idx
)
SELECT sample, CAST(count(*) AS BIGINT) AS cells, CAST(count(*) FILTER (WHERE called) AS BIGINT) AS called,
       CAST(count(*) FILTER (WHERE non_ref) AS BIGINT) AS non_ref,
       count(*) FILTER (WHERE called) / count(*) AS call_rate
FROM flagged GROUP BY sample
"""

REFUSED_SHARDS_SQL = f"""
WITH {SAMPLE_LISTS_CTE}
SELECT shard_id, same_set FROM checked WHERE NOT matches
"""
