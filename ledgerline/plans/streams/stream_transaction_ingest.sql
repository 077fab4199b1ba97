SELECT * FROM distinct_bookings
