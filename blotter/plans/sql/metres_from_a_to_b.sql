2 * 6371000 * asin(sqrt(least(1,
    sin(radians(b.latitude::DOUBLE - a.latitude::DOUBLE) / 2) ** 2
    + cos(radians(a.latitude)) * cos(radians(b.latitude)) * sin(radians(b.longitude::DOUBLE - a.longitude::DOUBLE) / 2) ** 2
)))
