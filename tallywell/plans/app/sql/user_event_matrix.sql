-- Each user's count of every action.
SELECT user_id,
       count(*) FILTER (event_name = 'advert_open') AS n_advert_open,
       count(*) FILTER (event_name = 'contacts_call') AS n_contacts_call,
       count(*) FILTER (event_name = 'contacts_show') AS n_contacts_show,
       count(*) FILTER (event_name = 'favorites_add') AS n_favorites_add,
       count(*) FILTER (event_name = 'map') AS n_map,
       count(*) FILTER (event_name = 'photos_show') AS n_photos_show,
       count(*) FILTER (event_name = 'search') AS n_search,
       count(*) FILTER (event_name = 'tips_click') AS n_tips_click,
       count(*) FILTER (event_name = 'tips_show') AS n_tips_show,
       count(*) - n_advert_open - n_contacts_call - n_contacts_show - n_favorites_add - n_map
           - n_photos_show - n_search - n_tips_click - n_tips_show AS n_other,
       min(event_time) AS first_event_time,
       min(event_time) FILTER (event_name = 'contacts_show') AS first_contact_time
FROM $app_events_prepared GROUP BY 1
