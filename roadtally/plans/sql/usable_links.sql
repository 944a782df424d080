SELECT *
FROM road_links
WHERE len(path) >= 2 AND len(list_filter(path, lambda p: isfinite(p.lon) AND isfinite(p.lat))) = len(path)
