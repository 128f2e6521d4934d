SELECT * FROM {shelf_alerts}
