SELECT * FROM {{latest_deliveries}}
