"""The food-delivery service: orders, payments, dishes, users and the event log."""
