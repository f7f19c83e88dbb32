-- The streamed raw-history load ends equal to the batch load.
{raw_history}
SELECT endpoint, resource_id, resource_name, source_url, payload_sha256, source_observed_at, ingested_at, run_id FROM history
