"""Assistant billing and usage transformations, from collection planning to dashboard metrics."""
