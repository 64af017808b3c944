"""Readers, validators and writers that turn raw tables into detection series."""
