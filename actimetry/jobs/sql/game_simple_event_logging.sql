-- Events of the two-route variant, merged with the request headers (headers win).
WITH routes(path, route_type) AS (VALUES ('/', 'default'), ('/purchase_a_sword', 'purchase_sword'))
SELECT r.request_id,
       map_concat(MAP {'event_type': CASE WHEN r.method = 'DELETE' THEN 'delete' ELSE routes.route_type END},
                  r.headers) AS event
FROM game_requests r JOIN routes ON r.path = routes.path
WHERE r.method IN ('GET', 'DELETE')
