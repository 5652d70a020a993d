SELECT user_id, travel_count, travel_array FROM travel_route_all
