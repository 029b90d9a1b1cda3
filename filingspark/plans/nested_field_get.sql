-- The content length inside each page's fetch response.
SELECT page_id, response.headers.content_length AS value FROM summary_pages
