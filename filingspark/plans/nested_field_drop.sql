-- Each response without its content length.
SELECT page_id,
       CASE WHEN response IS NULL THEN NULL
            ELSE {'status': response.status,
                  'headers': CASE WHEN response.headers IS NULL THEN NULL
                                  ELSE {'content_type': response.headers.content_type} END,
                  'elapsed_ms': response.elapsed_ms} END AS response
FROM summary_pages
