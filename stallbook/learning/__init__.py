"""Models trained on orders and listings: failure risk, delivery time, pricing, recommendations and demand."""
