{raw_history}
SELECT * FROM history
