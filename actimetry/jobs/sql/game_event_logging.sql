-- Events emitted by logged requests, merged with their headers (headers win).
WITH routes(path, route_type, route_item, route_item_type) AS (
  VALUES ('/', 'default', NULL, NULL),
         ('/purchase_a_wooden_sword', 'purchase', 'sword', 'wood'),
         ('/purchase_a_wooden_shield', 'purchase', 'shield', 'wood'),
         ('/upgrade_to_metal_sword', 'upgrade', 'sword', 'metal'),
         ('/upgrade_to_metal_shield', 'upgrade', 'shield', 'metal'),
         ('/sell_a_metal_sword', 'sell', 'sword', 'metal'),
         ('/sell_a_metal_shield', 'sell', 'shield', 'metal'),
         ('/ditch_a_wooden_sword', 'ditch', 'sword', 'wood'),
         ('/ditch_a_wooden_shield', 'ditch', 'shield', 'wood')
)
SELECT r.request_id,
       map_concat(MAP {'event_type': CASE WHEN r.method = 'DELETE' THEN 'delete' ELSE routes.route_type END,
                       'item': routes.route_item, 'item_type': routes.route_item_type},
                  r.headers) AS event
FROM game_requests r JOIN routes ON r.path = routes.path
WHERE r.method IN ('GET', 'DELETE')
