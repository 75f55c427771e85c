SELECT * FROM bike_availability
