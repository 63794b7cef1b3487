"""What the columns of the stored tables hold; the tables carry these texts."""

MONEY_COLUMNS = {
    "fare_amount": "Fare by the meter, in dollars",
    "extra": "Surcharges for rush hour and night, in dollars",
    "mta_tax": "Transit tax set off by the meter, in dollars",
    "tip_amount": "Tip paid by card, in dollars; cash tips are not recorded",
    "tolls_amount": "Tolls paid on the trip, in dollars",
    "ehail_fee": "Fee for hailing the taxi by app, in dollars",
    "improvement_surcharge": "Surcharge per trip for accessible taxis, in dollars",
    "total_amount": "All charges to the passenger without cash tips, in dollars",
}

DELIVERED_TRIPS = {
    **MONEY_COLUMNS,
    "unique_row_id": "Equal for all records of one trip",
    "filename": "Delivered file that the record came in",
    "service": "yellow (street hail) or green (borough taxi)",
    "delivered_at": "When the file arrived",
    "file_id": "Number of the delivered file",
    "VendorID": "Code of the company whose meter recorded the trip",
    "pickup_datetime": "Clock time when the meter was started",
    "dropoff_datetime": "Clock time when the meter was stopped",
    "passenger_count": "Passengers, as entered by the driver",
    "trip_distance": "Miles by the meter",
    "RatecodeID": "Code of the rate in effect at the end; 99 is unknown",
    "store_and_fwd_flag": "Y if the record was kept in the car before it was sent",
    "PULocationID": "Zone where the meter was started",
    "DOLocationID": "Zone where the meter was stopped",
    "payment_type": "Code of how the passenger paid",
    "congestion_surcharge": "Surcharge for trips through the congestion zone, in dollars",
    "trip_type": "1 for a street hail, 2 for a dispatched trip",
}

TRIP_FACTS = {
    **MONEY_COLUMNS,
    "trip_id": "Key of the trip, from vendor, pickup time, pickup zone and service",
    "vendor_id": "Company whose meter recorded the trip",
    "service_type": "Green or Yellow",
    "rate_code_id": "Code of the rate in effect at the end",
    "pickup_location_id": "Zone where the trip began",
    "pickup_borough": "Borough of the pickup zone",
    "pickup_zone": "Name of the pickup zone",
    "dropoff_location_id": "Zone where the trip ended",
    "dropoff_borough": "Borough of the drop-off zone",
    "dropoff_zone": "Name of the drop-off zone",
    "pickup_datetime": "Clock time when the trip began",
    "dropoff_datetime": "Clock time when the trip ended",
    "store_and_fwd_flag": "Y if the record was kept in the car before it was sent",
    "passenger_count": "Passengers, as entered by the driver",
    "trip_distance": "Miles by the meter",
    "trip_type": "1 for a street hail, 2 for a dispatched trip",
    "trip_duration_minutes": "Minute boundaries between pickup and drop-off",
    "payment_type": "Code of how the passenger paid; 0 if unknown",
    "payment_type_description": "How the passenger paid, in words",
}

ZONE_DIMENSION = {
    "location_id": "Number of the taxi zone",
    "borough": "Borough that the zone lies in",
    "zone": "Name of the zone; some zones share one",
    "service_zone": "Which taxis may pick up there",
}

VENDOR_DIMENSION = {
    "vendor_id": "Code of a company that records trips",
    "vendor_name": "Name of the company",
}

MONTHLY_ZONE_REVENUE = {
    "pickup_zone": "Name of the pickup zone, or Unknown Zone",
    "revenue_month": "First day of the month of pickup",
    "service_type": "Green or Yellow",
    "total_monthly_trips": "Trips begun in the zone that month",
    "avg_monthly_passenger_count": "Mean passengers of trips that state them",
    "avg_monthly_trip_distance": "Mean miles of trips that state them",
    "revenue_monthly_fare": "Sum over the month's trips. " + MONEY_COLUMNS["fare_amount"],
    **{f"revenue_monthly_{c}": f"Sum over the month's trips. {text}" for c, text in MONEY_COLUMNS.items() if c != "fare_amount"},
}
