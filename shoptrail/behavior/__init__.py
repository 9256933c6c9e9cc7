"""Shopper behavior analytics: funnels, visits, retention, searches and product affinity."""
