"""Normalisation of landed outage-map responses into outage records.

Input is the table of landed HTTP responses (one row per response, with pass,
utility, kind, tile quadkey or page offset, status and body).  A *unit* is one
(pass_id, utility_id); all its records share the unit's observation time.
Bodies are parsed once into VARIANT values and read with path expressions, so
the vendors' irregular shapes never leave the JVM.
"""
