"""Models trained with Spark ML on the marts: review scores, late deliveries, repeat purchases and RFM clusters."""
