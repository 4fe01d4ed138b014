"""DuckDB reference queries for the jobs in :mod:`tickloom.plans.topics`."""

from tickloom.plans.shared_sql import MESSAGES, QUOTES, TICKS, as_string

STOCK_TOPIC_SCAN = """
SELECT topic, msg_offset, try(decode(msg_value)) AS value
FROM stock_messages JOIN feed_topics USING (topic) WHERE subscribed"""

FX_TOPIC_SCAN = """
SELECT topic, msg_offset, try(decode(msg_value)) AS value
FROM fx_messages JOIN feed_topics USING (topic) WHERE subscribed"""

STOCK_PARSE = f"WITH {MESSAGES}, {TICKS} SELECT * FROM ticks"

FX_PARSE = f"WITH {MESSAGES}, {QUOTES} SELECT * FROM quotes"

JSON_SCHEMA_EXPAND = f"""WITH {MESSAGES}, {TICKS}
SELECT topic, msg_offset, time, value, volume, {as_string("Remark")} AS remark FROM all_ticks"""

MESSAGE_QUARANTINE = f"""WITH {MESSAGES}, {TICKS}, {QUOTES},
checked AS (
    SELECT feed, topic, msg_offset, msg_value, doc, time IS NULL AS no_key,
           concat_ws(',', if(time IS NULL, 'Timestamp', NULL), if(value IS NULL, 'Value', NULL),
                     if(volume IS NULL, 'Volume', NULL)) AS bad_fields
    FROM all_ticks
    UNION
    SELECT feed, topic, msg_offset, msg_value, doc, time IS NULL OR from_currency IS NULL OR to_currency IS NULL,
           concat_ws(',', if(from_currency IS NULL, 'From Currency Code', NULL),
                     if(to_currency IS NULL, 'To Currency Code', NULL),
                     if(exchange_rate IS NULL, 'Exchange Rate', NULL), if(time IS NULL, 'Last Refreshed', NULL))
    FROM all_quotes)
SELECT feed, topic, msg_offset,
       CASE WHEN msg_value IS NULL THEN 'no_value' WHEN doc IS NULL THEN 'malformed'
            WHEN no_key THEN 'no_key' ELSE 'no_measure' END AS reason,
       bad_fields, msg_value
FROM checked WHERE bad_fields != ''"""

LOG_RETENTION = f"""WITH {MESSAGES},
assessed AS (
    SELECT DISTINCT m.feed, topic, msg_offset, coalesce(retention_ms, 86400000)::HUGEINT * 1000 AS retention,
           retention < 0
           OR (SELECT epoch_us(max(appended_at)) FROM messages) - epoch_us(appended_at) <= retention AS stays
    FROM messages m LEFT JOIN feed_topics USING (topic))
SELECT feed, topic, count(*) FILTER (stays) AS kept, count(*) FILTER (NOT stays) AS expired,
       min(msg_offset) FILTER (stays) AS first_kept_offset
FROM assessed GROUP BY ALL"""

STREAM_START_OFFSETS = f"""WITH {MESSAGES}
SELECT m.feed, topic, count(*) AS deliveries, min(msg_offset) AS first_offset, max(msg_offset) AS last_offset
FROM messages m JOIN feed_topics USING (topic)
WHERE subscribed AND (start_offset IS NULL OR msg_offset >= start_offset) GROUP BY ALL"""

STREAM_REPUBLISH = """
SELECT 'stocks_copy' AS topic, topic AS source_topic, msg_offset AS source_offset,
       try(decode(msg_key)) AS key, try(decode(msg_value)) AS value
FROM stock_messages WHERE (key IS NULL) = (msg_key IS NULL) AND (value IS NULL) = (msg_value IS NULL)"""
