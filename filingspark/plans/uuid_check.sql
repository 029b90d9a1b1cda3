-- Request ids checked as hex UUIDs.
SELECT fetch_id, request_id, regexp_full_match(replace(regexp_replace(replace(replace(request_id, 'urn:', ''), 'uuid:', ''), '^[{}]+|[{}]+$', '', 'g'), '-', ''), '[0-9a-fA-F]{32}') AS valid
FROM portal_pages WHERE request_id IS NOT NULL
