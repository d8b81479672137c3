"""The panel and profile queries in DuckDB SQL. Decompositions have no SQL equivalent and are checked against NumPy."""

_INDICATOR_PREFIXES = (
    "Access",
    "GDP",
    "Merchandise",
    "Prevalence",
    "School",
    "Secure",
    "Statistical",
    "Vulnerable",
    "Women",
)
_VARIABLES = [prefix.lower() for prefix in _INDICATOR_PREFIXES]

DISTRICTS = f"""
WITH districts AS (
    SELECT district_name, {", ".join(f"if(isfinite({name}), {name}, NULL) AS {name}" for name in _VARIABLES)}
    FROM district_matrix),
cells AS (
    SELECT district_name, unnest({_VARIABLES}) AS variable, unnest([{", ".join(_VARIABLES)}]) AS reading
    FROM districts)
"""

_OBSERVATIONS = """
WITH observations AS (
    SELECT country_code, indicator_name, indicator_code, unnest([2016, 2017, 2018, 2019, 2020]) AS year_no,
           unnest([y2016, y2017, y2018, y2019, y2020]) AS reading
    FROM indicator_panel)
"""

_PIVOT_AGGREGATIONS = [
    f"max(readings[1]) FILTER (word = '{prefix}' AND len(readings) = 1) {prefix.lower()}"
    for prefix in _INDICATOR_PREFIXES
]

INDICATOR_PIVOT_SQL = f"""
WITH cells AS (
    SELECT country_name, split_part(indicator_name, ' ', 1) AS word,
           list(DISTINCT y2019) FILTER (isfinite(y2019)) AS readings
    FROM indicator_panel JOIN country_meta USING (country_code)
    WHERE region = 'East Asia & Pacific' AND word IN {_INDICATOR_PREFIXES} GROUP BY ALL)
SELECT country_name, {", ".join(_PIVOT_AGGREGATIONS)} FROM cells GROUP BY country_name"""

YEARLY_OBSERVATIONS_SQL = f"""{_OBSERVATIONS}
SELECT o.country_code, indicator_code, year_no, reading, region, m.country_code IS NOT NULL AS in_meta
FROM observations o LEFT JOIN country_meta m ON m.country_code = o.country_code WHERE isfinite(reading)"""

INDICATOR_COVERAGE_SQL = f"""{_OBSERVATIONS},
located AS (SELECT * FROM observations JOIN country_meta USING (country_code) WHERE region IS NOT NULL),
regions AS (SELECT region, count(DISTINCT country_code) AS countries FROM located GROUP BY ALL),
covered AS (
    SELECT region, indicator_name, year_no, count(DISTINCT country_code) FILTER (isfinite(reading)) AS reported
    FROM located GROUP BY ALL)
SELECT region, indicator_name, year_no, countries, reported, 100 * (countries - reported) / countries AS missing_pct,
       (row_number() OVER (PARTITION BY region, year_no ORDER BY reported DESC, indicator_name))::INT AS rank_no
FROM covered JOIN regions USING (region)"""

FINITE_DISTRICTS_SQL = f"{DISTRICTS} SELECT * FROM districts"

COLUMN_SUMMARY_SQL = f"""{DISTRICTS}
SELECT variable, count(reading) AS observed, count(*) - count(reading) AS missing, min(reading) AS minimum,
       quantile_cont(reading, 0.25) AS q1, quantile_cont(reading, 0.5) AS median, avg(reading) AS mean,
       quantile_cont(reading, 0.75) AS q3, max(reading) AS maximum
FROM cells GROUP BY ALL"""

COLUMN_MOMENTS_SQL = f"""{DISTRICTS}
SELECT variable, round(avg(reading), 2) AS mean, round(var_samp(reading), 2) AS variance FROM cells GROUP BY ALL"""

STANDARDIZED_DISTRICTS_SQL = f"""{DISTRICTS}
SELECT district_name,
       {", ".join(f"({name} - avg({name}) OVER ()) / stddev_samp({name}) OVER () AS {name}" for name in _VARIABLES)}
FROM districts"""

CORRELATION_MATRIX_SQL = f"""{DISTRICTS},
complete AS (SELECT * FROM cells QUALIFY count(reading) OVER (PARTITION BY district_name) = {len(_VARIABLES)})
SELECT a.variable AS variable_a, b.variable AS variable_b, corr(a.reading, b.reading) AS correlation,
       count(*) AS rows_used
FROM complete a JOIN complete b USING (district_name) GROUP BY ALL"""
