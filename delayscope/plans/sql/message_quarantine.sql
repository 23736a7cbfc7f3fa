-- Invalid messages with the first rule each breaks, one row per message id.
SELECT DISTINCT msg_id, msg_value, reason FROM ({parsed_messages}) WHERE reason IS NOT NULL
