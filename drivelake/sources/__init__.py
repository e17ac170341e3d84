"""Readers, schemas and storage for the drive metadata lake."""
