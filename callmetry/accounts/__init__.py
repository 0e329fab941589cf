"""Customer account analytics: billing, revenue, subscriptions, health and engagement."""
