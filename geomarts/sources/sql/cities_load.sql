SELECT zone_key, city, lat, lon, timezone FROM zones
