-- One row per message id of the raw table.
SELECT DISTINCT msg_id, msg_key, msg_value, broker_ts FROM delay_messages
