SELECT record_id, decode(value) AS json_str FROM tx_messages
