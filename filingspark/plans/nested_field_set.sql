-- Each response with its content type set to text/html where headers exist.
SELECT page_id,
       CASE WHEN response.headers IS NULL THEN response
            ELSE {'status': response.status,
                  'headers': {'content_type': 'text/html', 'content_length': response.headers.content_length},
                  'elapsed_ms': response.elapsed_ms} END AS response
FROM summary_pages
