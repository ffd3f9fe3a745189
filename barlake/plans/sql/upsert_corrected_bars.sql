WITH {{latest_deliveries}}
FROM latest_deliveries
