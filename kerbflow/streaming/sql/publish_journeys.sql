-- uses: tick_messages
SELECT * EXCLUDE (under_way) FROM tick_messages WHERE under_way
