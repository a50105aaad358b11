"""DuckDB SQL equivalent of the documents written to the search index."""

from wardcast.plans.shared_sql import COUNT_COLUMNS, TREND_COLUMNS
from wardcast.plans.store_sql import MATCHES_INDEX_MAPPING
from wardcast.streaming.fitting_sql import STREAM_TREND_APPEND

STREAM_INDEX_DOCUMENTS = f"""
SELECT concat_ws('/', 'topic', record_offset, 0, line_no) AS document_id, report_date::VARCHAR AS date,
       epoch_seconds AS timestamp, region, region_name, {COUNT_COLUMNS}, {TREND_COLUMNS}
FROM ({STREAM_TREND_APPEND}) WHERE {MATCHES_INDEX_MAPPING}"""
