"""Jobs for court cases, charges, prosecutor referrals, and tracing arrests through to sentencing."""
