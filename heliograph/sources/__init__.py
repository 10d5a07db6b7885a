"""Inputs: raw tables, landed weather payloads, request planning and fetching."""
