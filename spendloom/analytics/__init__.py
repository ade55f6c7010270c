"""Spend and campaign analyses over the stored facts."""
