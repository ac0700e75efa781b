FROM ${fact_trip}
