-- Each response copied into a fresh record of defaults.
SELECT page_id,
       {'http': {'status': response.status, 'type': response.headers.content_type},
        'timing': {'ms': response.elapsed_ms}, 'source': 'summary'} AS record
FROM summary_pages
