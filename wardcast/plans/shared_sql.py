"""Shared DuckDB fragments for the reference SQL that reproduces the jobs' results.

The SQL favours simplicity over speed: self-joins instead of windows and blocks, and
128-bit integers throughout. It reads the input tables by name and assumes a UTC session.
"""

from wardcast.schema import COUNT_FIELDS, METRICS, PREDICTIONS, REPORT_FIELDS

COUNT_COLUMNS = ", ".join(METRICS)
TREND_COLUMNS = ", ".join(PREDICTIONS)
REPORT_SELECT_LIST = f"report_date, epoch(report_date)::BIGINT AS epoch_seconds, region, region_name, {COUNT_COLUMNS}"
COUNT_SUMS = ", ".join(f"sum({name})::BIGINT AS {name}" for name in METRICS)
CHART_SUMS = ", ".join(
    f"sum({name})::BIGINT AS {name}" for name in (*METRICS, *PREDICTIONS)
)
WEEK_START = "report_date - ((isodow(report_date) + 1) % 7)::INT"


def render_per_metric(template: str, separator: str = ", ") -> str:
    return separator.join(template.replace("{m}", metric) for metric in METRICS)


def unpivot_sql(table: str) -> str:
    """Return a subquery that unpivots each row into three, with ``metric`` and ``actual`` columns."""
    return (
        "("
        + render_per_metric(
            f"SELECT *, '{{m}}' AS metric, {{m}} AS actual FROM {table}", " UNION ALL "
        )
        + ")"
    )


def regression_sums_sql(x: str, y: str) -> str:
    """Return the aggregates ``n``, ``sx``, ``sy``, ``sxx``, ``sxy`` and ``syy`` over points with a non-null y."""
    x, y = f"({x})::HUGEINT", f"({y})::HUGEINT"
    terms = {
        "sx": x,
        "sy": y,
        "sxx": f"{x} * {x}",
        "sxy": f"{x} * {y}",
        "syy": f"{y} * {y}",
    }
    sums = ", ".join(
        f"sum({term}) FILTER ({y} IS NOT NULL) AS {name}"
        for name, term in terms.items()
    )
    return f"count({y}) AS n, {sums}"


SCALED_COVARIANCE = "(n * sxy - sx * sy)"
SCALED_X_VARIANCE = "(n * sxx - sx * sx)"
SCALED_Y_VARIANCE = "(n * syy - sy * sy)"
SLOPE = f"CASE WHEN {SCALED_X_VARIANCE} = 0 THEN 0 ELSE {SCALED_COVARIANCE}::DOUBLE / {SCALED_X_VARIANCE}::DOUBLE END"
INTERCEPT = f"CASE WHEN {SCALED_X_VARIANCE} = 0 THEN sy / n ELSE (sy * sxx - sx * sxy)::DOUBLE / {SCALED_X_VARIANCE}::DOUBLE END"


def predict_at(x: str | int) -> str:
    """Return SQL for the prediction at x from the ``regression_sums_sql`` columns, floored and clamped at zero."""
    return f"""(CASE WHEN n = 0 THEN NULL WHEN {SCALED_X_VARIANCE} = 0 THEN greatest(sy, 0) // n
                     ELSE greatest(sy * sxx - sx * sxy + {SCALED_COVARIANCE} * ({x}), 0) // {SCALED_X_VARIANCE} END)::BIGINT"""


def pivoted_predictions(x: str | int) -> str:
    """Return aggregates that pivot the predictions at x into one column per metric."""
    return render_per_metric(
        f"max({predict_at(x)}) FILTER (metric = '{{m}}') AS predicted_{{m}}"
    )


def rolling_regression_sums(table: str, farthest: int = 14, nearest: int = 0) -> str:
    """Return a subquery of rolling regression sums per row and metric.

    The window spans ``farthest`` to ``nearest`` rows preceding; x is 0 on the current row's date.
    """
    row_number_sql = "SELECT *, row_number() OVER (PARTITION BY region, metric ORDER BY report_date) AS place"
    return f"""(
        WITH numbered AS ({row_number_sql} FROM {unpivot_sql(table)}),
        wanted AS (SELECT *, place - unnest(range({nearest}, {farthest} + 1)) AS partner FROM numbered)
        SELECT a.region, a.report_date, a.metric, a.actual, {regression_sums_sql("b.report_date - a.report_date", "b.actual")}
        FROM wanted a JOIN numbered b ON a.region = b.region AND a.metric = b.metric AND a.partner = b.place
        GROUP BY ALL)"""


def with_predictions(table: str, horizon: int = 0) -> str:
    """Return a subquery that adds trend predictions to a table with one row per region and day."""
    trends = f"SELECT region, report_date, {pivoted_predictions(horizon)} FROM {rolling_regression_sums(table)} GROUP BY ALL"
    return f"(SELECT * FROM {table} JOIN ({trends}) USING (region, report_date))"


def with_arrival_predictions(table: str) -> str:
    """Return a subquery that adds predictions as of each row's ``arrival``. Requires a unique ``serial``."""
    return f"""(
        WITH seen AS (
            SELECT a.serial, unnest(max_by(b.serial, (b.report_date, b.serial), 14)) AS partner
            FROM {table} a JOIN {table} b
              ON a.region = b.region AND b.arrival < a.arrival AND b.report_date < a.report_date
            GROUP BY a.serial
            UNION ALL SELECT serial, serial FROM {table}),
        sums AS (
            SELECT a.serial, b.metric, {regression_sums_sql("b.report_date - a.report_date", "b.actual")}
            FROM {table} a JOIN seen USING (serial) JOIN {unpivot_sql(table)} b ON b.serial = seen.partner
            GROUP BY ALL)
        SELECT * FROM {table} JOIN (SELECT serial, {pivoted_predictions(0)} FROM sums GROUP BY ALL) USING (serial))"""


def latest_per_day(table: str, order_by: str) -> str:
    return f"(FROM {table} QUALIFY row_number() OVER (PARTITION BY region, report_date ORDER BY {order_by}) = 1)"


HISTORY_CTE = f"stored AS (SELECT * REPLACE ({render_per_metric('{m}::BIGINT AS {m}')}) FROM stats_history)"
DEDUPED_HISTORY_CTE = (
    f"{HISTORY_CTE}, kept AS {latest_per_day('stored', 'row_id DESC')}"
)
LATEST_TRENDS_CTE = f"""newest AS (
    SELECT * FROM {rolling_regression_sums("kept")} QUALIFY report_date = max(report_date) OVER (PARTITION BY region))"""


def cast_and_validate(table: str) -> str:
    """Return a subquery that adds typed columns for the six raw fields, and the first failed check as ``fault``."""
    date_text = "regexp_extract(trim(data, ' '), '(?s)^([0-9/-]{10})([T ].*)?$', 1)"
    date_formats = {
        "[0-9]{4}-[0-9]{2}-[0-9]{2}": "%Y-%m-%d",
        "[0-9]{4}/[0-9]{2}/[0-9]{2}": "%Y/%m/%d",
        "[0-9]{2}/[0-9]{2}/[0-9]{4}": "%m/%d/%Y",
    }
    date_cases = " ".join(
        f"WHEN regexp_full_match({date_text}, '{pattern}') THEN try_strptime({date_text}, '{fmt}')::DATE"
        for pattern, fmt in date_formats.items()
    )
    count_casts = ", ".join(
        f"try_cast({field} AS BIGINT) AS {metric}"
        for field, metric in COUNT_FIELDS.items()
    )
    counts_valid = " AND ".join(
        f"regexp_full_match(coalesce({field}, ''), ' *(-?[0-9]{{1,9}})? *')"
        for field in COUNT_FIELDS
    )
    return f"""(
        SELECT *, CASE WHEN report_date IS NULL OR year(report_date) < 1 THEN 'date'
                       WHEN NOT regexp_full_match(coalesce(codice_regione, ''), ' *[0-9]{{1,9}} *') THEN 'code'
                       WHEN coalesce(region_name, '') = '' THEN 'name'
                       WHEN NOT ({counts_valid}) THEN 'count' END AS fault
        FROM (SELECT *, CASE {date_cases} END AS report_date, printf('%02d', try_cast(codice_regione AS BIGINT)) AS region,
                     denominazione_regione AS region_name, {count_casts}
              FROM {table}))"""


LANDED_CTE = f"landed AS (SELECT * FROM {cast_and_validate('(SELECT DISTINCT * FROM report_lines)')} WHERE fault IS NULL)"

_CSV_FIELD = r'("([^"]|"")*"|[^",\n]*)'
_REPORT_FIELDS_SQL = str(list(REPORT_FIELDS))

# Requires ``texts`` (id, part, text). Defines ``headers`` (of the parseable texts), ``data_lines`` (their
# raw fields), ``judged`` (the same lines with any rejection reason) and ``valid`` (lines that pass validation).
PARSED_CTE = rf"""
    well_quoted AS (
        SELECT id, part, regexp_replace(text, '^\x{{FEFF}}', '') AS body FROM texts
        WHERE regexp_full_match(body, '({_CSV_FIELD}(,|\r?\n))*{_CSV_FIELD}')),
    line_lists AS (
        SELECT id, part, [line FOR line IN
                   [regexp_replace(ended, '\r?\n$', '') FOR ended IN regexp_extract_all(body, '("[^"]*"|[^"\n])*\n?')]
               IF line != ''] AS lines
        FROM well_quoted),
    csv_rows AS (
        SELECT id, part, (number - 1)::INT AS line_no,
               [CASE WHEN field[1] = '"' THEN replace(regexp_replace(field, '^"|"$', '', 'g'), '""', '"') ELSE field END
                FOR field IN regexp_extract_all(line || ',', '{_CSV_FIELD},', 1)] AS fields
        FROM (SELECT id, part, unnest(lines) AS line, generate_subscripts(lines, 1) AS number FROM line_lists)),
    headers AS (
        SELECT id, part, fields AS header FROM csv_rows WHERE line_no = 0 AND list_has_all(fields, {_REPORT_FIELDS_SQL})),
    data_lines AS (
        SELECT id, part, line_no, fields, len(fields) != len(header) AS ragged,
               {", ".join(f"nullif(fields[list_position(header, '{name}')], '') AS {name}" for name in REPORT_FIELDS)}
        FROM csv_rows JOIN headers USING (id, part) WHERE line_no > 0),
    judged AS (SELECT *, CASE WHEN ragged THEN 'fields' ELSE fault END AS reason FROM {cast_and_validate("data_lines")}),
    valid AS (SELECT * FROM judged WHERE reason IS NULL)"""

LATEST_VALID_CTE = (
    f"last_valid AS {latest_per_day('valid', 'id DESC, part DESC, line_no DESC')}"
)


def json_object(text: str) -> str:
    return f"CASE WHEN json_valid({text}) THEN CASE WHEN json_type({text}) = 'OBJECT' THEN {text} END END"


def json_string(document: str, path: str) -> str:
    return f"CASE WHEN json_type({document}, '{path}') = 'VARCHAR' THEN json_extract_string({document}, '{path}') END"


DECODED_CTE = f"""decoded AS (
    SELECT *, {json_string("document", "$.message")} AS message, {json_string("document", "$.uuid")} AS uuid
    FROM (SELECT *, {json_object("utf8")} AS document
          FROM (SELECT *, try(decode(record_value)) AS utf8 FROM topic_records)))"""
TOPIC_LINES_CTE = f"{DECODED_CTE}, texts AS (SELECT record_offset AS id, 0 AS part, message AS text FROM decoded), {PARSED_CTE}"

DATED_FILES_CTE = r"""dated AS (
    SELECT *, try_strptime(regexp_extract(file_name, '^regions-([0-9]{8})\.csv$', 1), '%Y%m%d')::DATE AS file_date,
           http_status IS NOT DISTINCT FROM 200 AND body IS NOT NULL AS fetched
    FROM daily_files WHERE year(file_date) >= 1)"""

_NUMBER = "-?[0-9][0-9.eE+-]*"
_POSITION = rf"\[{_NUMBER},{_NUMBER}\]"
_RING = rf"\[{_POSITION}(,{_POSITION}){{3,}}\]"
_POLYGON = rf"\[{_RING}(,{_RING})*\]"

# Defines ``drawable`` (uploads with a valid geometry) and ``features`` (the latest valid upload per code).
FEATURES_CTE = rf"""
    uploads AS (
        SELECT *, {json_string("document", "$.type")} AS geometry_type,
               CASE geometry_type WHEN 'Polygon' THEN '[' || json_extract(document, '$.coordinates') || ']'
                                  WHEN 'MultiPolygon' THEN json_extract(document, '$.coordinates')::VARCHAR
               END AS nested
        FROM (SELECT *, {json_object("geometry_json")} AS document FROM region_features)),
    shaped AS (
        SELECT *, try_cast(nested AS DOUBLE[][][][]) AS polygons, flatten(flatten(polygons)) AS positions
        FROM uploads WHERE regexp_full_match(nested, '\[{_POLYGON}(,{_POLYGON})*\]')),
    drawable AS (
        SELECT * FROM (
            SELECT *, list_min([p[1] FOR p IN positions]) AS min_lon, list_min([p[2] FOR p IN positions]) AS min_lat,
                      list_max([p[1] FOR p IN positions]) AS max_lon, list_max([p[2] FOR p IN positions]) AS max_lat
            FROM shaped WHERE list_bool_and([ring[1] = ring[-1] FOR ring IN flatten(polygons)]))
        WHERE min_lon >= -180 AND max_lon <= 180 AND min_lat >= -90 AND max_lat <= 90),
    features AS (
        SELECT * FROM drawable WHERE istat_id IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY istat_id ORDER BY feature_id DESC) = 1)"""
