"""Property listings: cleaning, price factors, valuation and anomaly detection."""
