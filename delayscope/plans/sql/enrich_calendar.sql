-- Calendar event name of each valid message's date.
SELECT d.msg_id, c.event_name AS event_lookup
FROM ({message_decode}) d LEFT JOIN ({calendar_lookup_load}) c ON c.day = CAST(d.ts AS DATE)
