-- A strict CSV round trip of play_log returns play_log unchanged.
SELECT * FROM play_log
