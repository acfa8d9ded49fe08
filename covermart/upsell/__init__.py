"""Upsell analytics for digital buyers: conversion rates, time to conversion and attribution."""
