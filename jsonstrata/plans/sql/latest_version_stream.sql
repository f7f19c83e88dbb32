-- Newest stored version per URL.
{raw_history}
SELECT source_url, endpoint, payload_sha256, source_observed_at FROM newest
